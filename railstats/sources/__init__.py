"""Readers and writers: stored stops, timetable pages, stations, weather, CSV export."""
