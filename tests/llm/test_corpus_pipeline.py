import random

import corpus_pipeline


def test_all_stages_on_a_small_folder(spark, tmp_path):
    # Texts made up for the test: 30 of their own, a copy and a near copy of some, and an empty one.
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(120)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i]) for i in range(5)] + [(200 + i, texts[i] + " more words") for i in range(10, 15)]
    rows += [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' as lang", "'web' as source", "coalesce(length(text), 0) as n_chars"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.range(30).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source is taken one and a half times, so every document that stays is packed at least once.
    assert {r.doc_id for r in pieces} == {*range(30), 300}
    for r in pieces:
        assert 0 < r.length <= r.doc_tokens and r.offset + r.length <= 4096
