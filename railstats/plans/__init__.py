"""Jobs and analyses over the named input tables."""
