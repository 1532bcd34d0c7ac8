"""Corpus operators on small rows made up here: null and clashing names, odd line ends, weights without a source."""

from shopframe.llm import language_model, lines, mixture, passages, quality, similar, vectors

DOCS = "doc_id long, text string, source string, whole int, cumulative string, n int, row string"


def test_mixture_takes_any_names_weights_and_ids(spark):
    rows = [(None, f"text {i}", f"s{i % 3}", 1, "c", 2, "r") for i in range(300)] + [(5, "x", None, 1, "c", 2, "r")]
    docs = spark.createDataFrame(rows, DOCS)
    assert mixture.mix_sources(docs, weights={"nowhere": 1.0}).count() == 0
    mixed = mixture.mix_sources(docs, epochs=2.0)
    assert mixed.columns == [*docs.columns, "copy"]
    copies = {r["count"] for r in mixed.groupBy("text").count().collect()}
    assert len(copies) > 2, "texts without a doc_id are drawn one by one"


def test_shared_lines_with_carriage_returns_and_null_ids(spark):
    rows = [(i if i else None, f"own {i}\r\n\r\nshared by all\r\nlast {i}", f"s{i}") for i in range(8)]
    got = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in got} == {(i if i else None, f"own {i}\r\n\r\nlast {i}", 1) for i in range(8)}


def test_scores_keep_columns_named_like_statistics(spark):
    name = quality.STATISTICS[0]
    docs = spark.createDataFrame([(1, "a b", 7), (2, None, 8)], f"doc_id long, text string, {name} int")
    got = quality.score_quality(docs, quality.RuleModel(0.0))
    assert got.columns == ["doc_id", "text", name, "score"] and {r[2] for r in got.collect()} == {7, 8}


def test_rows_without_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, passage), (1, passage), (2, passage + " end"), (None, None)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in passages.drop_repeated_passages(docs).collect())
    assert removed == [(0, 0), (0, 0), (1, 0), (2, 60)]
    classes = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar.similar_sets(docs).collect() if r.n_shingles)
    assert classes == [(0, 57, None), (1, 57, 1), (2, 58, 1)]
    assert {r.doc_id for r in language_model.score_texts(docs, language_model.fit(docs)).collect()} == {1, 2}
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<float>")
    table = vectors.quantized(rows)
    assert [(r.query_id, r.vec_id) for r in vectors.nearest(table, table.where("vec_id = 1")).collect()] == [(1, 2)]
