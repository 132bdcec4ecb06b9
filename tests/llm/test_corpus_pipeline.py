import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, tmp_path):
    item = " ".join(f"question{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    # Invented documents: clean ones, a copy, benchmark text, no letters, personal data.
    body = [" ".join(f"word{(k * 7 + j) % 91} text{j * k % 53}" for j in range(60)) for k in range(12)]
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(body)]
    rows += [(20, body[3], "en", "s", 5), (21, item, "en", "s", 5), (22, "123 ...", "en", "s", 5), (23, None, None, None, None),
             (24, "write to jo@mail.example.com today", "en", "s", 34)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) == {*range(12), 24}
    assert texts[24] == "write to [email] today"
    assert all(texts[k] == body[k] for k in range(12))
    coded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in coded} == set(texts)
    assert all(r.n_tokens == len(r.ids) > 0 for r in coded)


def test_texts_without_a_language_label_are_kept(spark):
    texts = ["plain words", "\u6f22\u5b57", "12 a", "123 ...", "", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2}


def test_documents_without_a_label_get_the_predicted_language(spark):
    words = {"en": "the house and this water with that light", "de": "das haus und dieses wasser mit jenem licht"}
    rows = [(k, " ".join(words[x].split()[(k + j) % 8] for j in range(12)), x) for k in range(60) for x in [("en", "de")[k % 2]]]
    rows += [(100, "und das wasser mit dem licht", None), (101, "and the water with this light", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {k: x for k, _, x in rows} | {100: "de", 101: "en"}
