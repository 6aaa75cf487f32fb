"""The corpus pipeline on a small table with planted junk and copies."""

from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.test_quality import made_up


def test_stages_keep_clean_documents(spark, tmp_path):
    rows, labels = made_up(900)
    copies = [(5000 + i, rows[i][1].replace(" ", "\n", 3), "x", None) for i in range(1, 60) if i % 3]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, size int"
    docs = [(i, t, "en", f"s{i % 4}", len(t), "x", None) for i, t, *_ in rows + copies]
    docs += [(None, None, None, None, None, None, None), docs[1]]
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    at = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, counts = at.columns, []
    for _, stage in STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == columns
        counts.append(Counter(r["doc_id"] for r in at.collect()))
    good, single, mixed = counts
    clean = {i for i, q in labels if q}
    assert len(clean - set(good)) < 0.03 * len(clean) and len(set(good) & {i for i, q in labels if not q}) < 10
    assert not set(single) & {c[0] for c in copies} and set(single.values()) == {1}
    assert clean & set(good) <= set(single)
    assert set(mixed) <= set(single) and max(mixed.values()) <= 2
    encoded = run(spark, str(tmp_path)).collect()
    assert all(r["round_trip"] for r in encoded)
    assert Counter(r["doc_id"] for r in encoded) == mixed
