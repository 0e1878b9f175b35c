import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.odd_rows import ODD_TEXTS, documents
from tipoff.llm import bpe, language, main_text, quality, sharding, token_counts
from tipoff.llm.queries import tokenizer_path
from tipoff.sources.versions import list_versions

TEXTS = [*ODD_TEXTS, "It's <|endoftext|>  we'll\n\n see  ", "'re\n've !'s"]


def test_tokens_equal_the_library(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_path())
    expected = {i + 1: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    docs, cache = documents(spark, TEXTS), str(tmp_path / "cache")
    for _ in range(2):
        counted = token_counts.count_tokens(docs, tokenizer_path(), cache).collect()
        assert {r.doc_id: r.n_tokens for r in counted} == {k: len(v) for k, v in expected.items()}
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    with open(tokenizer_path(), encoding="utf-8") as file:
        rows = bpe.encode_texts(docs.select("doc_id", "text"), file.read()).collect()
    for r in rows:
        assert r.token_ids == b"".join(i.to_bytes(4, "little") for i in expected[r.doc_id])
        assert r.decoded == (TEXTS[r.doc_id - 1] or "")


def test_counts_of_very_long_blank_runs(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    expected = len(Tokenizer.from_file(tokenizer_path()).encode(docs.first().text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(docs, tokenizer_path(), str(tmp_path / "cache")).first().n_tokens == expected
    assert token_counts.count_tokens(docs.limit(0), tokenizer_path(), str(tmp_path / "cache")).count() == 0


def test_shards_fit_their_limit(spark):
    copies = documents(spark, ["same text"]).select("doc_id", "text").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40))))
    docs = documents(spark, ["x" * (i % 90) for i in range(300)] + [None, "y" * 500]).select("doc_id", "text").union(copies.select("doc_id", "text"))
    rows = sharding.assign_shards(docs, limit=200).collect()
    assert len(rows) == 342
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(s) <= 200 or len(s) == 1 for s in sizes.values())


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(i, "x" * (i % 90)) for i in range(200)] + [(None, "null key"), (None, None), (7, "repeated key")] + [(5, "same")] * 90
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for limit in (200, 1 << 20):
        path = str(tmp_path / str(limit))
        sharding.write_shards(docs, path, limit)
        written = sharding.read_shards(spark, path, docs.schema)
        assert sorted(map(tuple, written.select("doc_id", "text").collect()), key=str) == sorted(rows, key=str)
        listed = sharding.list_shards(written).collect()
        assert len(listed) == len(rows) and all(r.shard_bytes <= limit for r in listed)
        assert {r.shard for r in listed} == {r.shard for r in sharding.assign_shards(docs, limit).collect()}
        assert len(written.inputFiles()) == len({r.shard for r in listed})


def test_directory_equals_one_built_by_splitting(spark, tmp_path):
    rows = [(i % 3, f"{i} " * (i % 40), i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Shard int")
    bits = lambda r: "".join(f"{xxhash.xxh64_intdigest(part.encode(), 42):064b}" for part in (str(r[0]), r[1]))

    def split(members: list, name: str) -> dict:
        if sum(len(r[1]) for r in members) <= 500 or len(members) == 1:
            return {r[2]: name for r in members}
        return {k: v for bit in "01" for k, v in split([r for r in members if bits(r)[len(name)] == bit], name + bit).items()} if members else {}

    expected = split(rows, "")
    assert max(map(len, expected.values())) > 64
    sharding.write_shards(docs, str(tmp_path / "shards"), 500)
    written = sharding.read_shards(spark, str(tmp_path / "shards"), docs.schema)
    assert {r[2]: r.shard_ for r in written.collect()} == expected and sharding.list_shards(written).count() == 400
    sharding.write_shards(docs.limit(0), str(tmp_path / "none"), 500)
    assert sharding.assign_shards(docs.limit(0), 500).count() == 0


def test_pipeline_keeps_documents_without_an_id_and_can_resume(spark, tmp_path):
    # Made-up documents: ids are null or repeated, and some texts are near copies or hold the benchmark item.
    words = [f"word{i} other{i * 7 % 31} more{i * 5 % 17}" for i in range(40)]
    unique, second, item = " ".join(words), " ".join(words[::-1]).upper(), " ".join(f"asked{chr(97 + i)}" for i in range(20))
    rows = [(None, unique), (7, second), (7, second), (None, item), (8, item + " then"), (9, None), (9, "...")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = str(tmp_path / "out")
    library = Tokenizer.from_file(tokenizer_path())
    kept = [(r.doc_id, r.n_tokens) for r in corpus_pipeline.run(spark, str(tmp_path), out).collect()]
    assert sorted(kept, key=str) == [(7, len(library.encode(second).ids)), (None, len(library.encode(unique).ids))]
    corpus_pipeline.run(spark, str(tmp_path), out)
    assert [len(list_versions(spark, f"{out}/{name}")) for name, _ in corpus_pipeline.STAGES] == [1] * 5


def test_classifiers_take_odd_rows(spark):
    docs = documents(spark, TEXTS)
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit_languages(labelled)).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 10} and len(found) == len(TEXTS)
    assert language.fit_languages(docs) is None
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(docs)).collect()
    assert all(0 <= r.quality <= 1 for r in scored) and len(scored) == len(TEXTS)


def test_documents_without_labels_stay_in_the_corpus(spark):
    kept = corpus_pipeline.known_languages(spark, documents(spark, TEXTS), "").collect()
    assert {r.doc_id for r in kept} == set(range(1, len(TEXTS) + 1)) - {1, 2, 3, 10}


def test_main_text_of_a_page():
    page = "<nav><a>Menu</a></nav><article><h1>Title</h1><p>One &amp;\n two<p>Three</article><footer>End</footer>"
    nodes, stream = main_text.parse(page)
    assert main_text.block_texts(stream, [bool(m) for m in main_text.hint(nodes)]) == "Title\nOne & two\nThree"
    assert main_text.block_texts(*reversed([[True], main_text.parse("")[1]])) == ""


def test_blocks_of_long_pages_have_their_place():
    for n in (4, 500):
        nodes, _ = main_text.parse("<p>Text</p>" * n)
        places = [row[main_text.FEATURES.index("place")] for row in main_text.describe(nodes)]
        assert places == [0.5] + [i / n for i in range(n)]
