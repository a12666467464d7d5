"""The pipeline on made-up documents: what each stage must drop or cut, and what must stay."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(21)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    line = lambda: " ".join(rng.choice(vocabulary) for _ in range(12)).capitalize() + "."
    text = lambda n=12: "\n".join(line() for _ in range(n))
    item, shared, clean = line() + " " + line(), line(), [text() for _ in range(30)]
    copied = clean[0].replace("\n", " ")
    rows = clean + [text() + "\n" + item, copied, "too short", None, text() + "\n" + shared, text() + "\n" + shared]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(rows)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(30), 34, 35}
    assert all(found[i].text == clean[i] and len(found[i].pieces) > 100 for i in range(30))
    assert shared in found[34].text and shared not in found[35].text
