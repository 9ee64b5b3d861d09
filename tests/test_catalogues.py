from railstats.plans import jobs


def test_a_catalogue_of_trains_ranks_no_stations(spark, data_dir, monkeypatch):
    def ranked(*_):
        raise AssertionError("a pass over all legs for another list")

    monkeypatch.setattr(jobs, "locale_rank", ranked)
    assert jobs.train_catalogue(spark, data_dir).count() > 0


def test_a_catalogue_of_classes_ranks_only_them(spark, data_dir, monkeypatch):
    ranked, rank = [], jobs.locale_rank
    monkeypatch.setattr(jobs, "locale_rank", lambda legs, name: ranked.append(name) or rank(legs, name))
    assert jobs.class_catalogue(spark, data_dir).count() > 0
    assert ranked == ["train_class"]
