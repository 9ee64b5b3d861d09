"""Every stage of the corpus pipeline on made-up rows with nulls, empty texts and repeated rows."""

import pytest
from corpus import frame, sentence

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, sentence(500, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def row(id, text):
    return (id, text, "en", "s", None if text is None else len(text), "clash", id)


def words(name, count):
    return " ".join(f"{name}{i}" if i % 5 else "the" for i in range(count))


BODY = {n: words(f"body{n}x", 70) for n in range(6)}
LINES = "\n".join(words(f"line{n}x", 20) for n in range(4))
ROWS = [row(1, BODY[1]), row(2, BODY[2]), row(2, BODY[2]), row(3, None), row(3, None), row(4, ""), row(None, BODY[4]),
        row(5, BODY[1] + " more"), row(6, LINES + "\n" + BODY[3]), row(7, BODY[5] + "\n" + LINES), row(8, LINES),
        row(9, BODY[0] + " " + sentence(500, 30)), row(10, "too short")]


def run(spark, folder, stage, data=ROWS):
    docs = frame(spark, data)
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert stage == "packing" or out.columns == docs.columns
    return sorted(((r["doc_id"] or 0, r["text"]) if stage != "packing" else (r["doc_id"] or 0, r["doc_tokens"]) for r in out.collect()), key=str)


def rest(*without, changed=()):
    changed = dict(changed)
    return sorted(((r[0] or 0, changed.get(r[0], r[1])) for r in ROWS if r[0] not in without), key=str)


def test_stages_on_odd_rows(spark, folder):
    assert run(spark, folder, "quality rules") == rest(3, 4, 10)
    assert run(spark, folder, "line dedup") == rest(8, changed={7: BODY[5]})
    once = rest(5, 2, 3)
    assert run(spark, folder, "near-duplicates") == sorted([*once, (2, BODY[2]), (3, None)], key=str)
    assert run(spark, folder, "benchmark decontamination") == rest(9)
    assert len(run(spark, folder, "packing")) >= len(ROWS)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_without_rows(spark, folder, stage):
    assert run(spark, folder, stage, []) == []


def test_the_whole_pipeline(spark, folder):
    frame(spark, ROWS).write.parquet(f"{folder}/documents.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids == {None, 1, 2, 6, 7}
