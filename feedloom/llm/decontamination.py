"""Find benchmark passages in training documents, through a positional inverted index of their words.

The index holds one posting for each word of each document: the word's hash,
the document and the position.  Every input split becomes a segment sorted by
word, so building it moves nothing between machines, and a search for a few words
passes over most of each segment.

A passage (ten words of a benchmark item) is looked up by its rarest word.  The
postings of its second rarest word, shifted by their distance in the passage,
cut these candidates down to few, and the words of the documents decide.  Two
kinds of match come back: the exact phrase, and all its words near each other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # everything in ASCII but digits and small letters
PASSAGE = 10  # words
SLACK = 4  # other words that may stand among those of a passage in a near match
CELL = 64  # positions are joined by cells of this length


def words_of(text: str | Column) -> Column:
    """Words of a text, with A-Z in small letters; none for a null text."""
    small = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(small, BREAKS), "")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What postings call a document: its id, or for want of one a hash of its text."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.xxhash64(text))


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the postings ``word`` (hash), ``doc`` and ``at`` (from 0) of all texts to the new folder ``path``."""
    postings = docs.select(document_key().alias("doc"), F.posexplode(words_of("text")).alias("at", "w"))
    return stage(docs.sparkSession, postings.select(F.xxhash64("w").alias("word"), "doc", "at")
                 .sortWithinPartitions("word", "doc"), path)


def passages_of(items: DataFrame, length: int = PASSAGE) -> DataFrame:
    """``item_id`` and ``words`` of each run of ``length`` words of an item; a shorter item is one passage."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    return (items.select("item_id", words_of("text").alias("w")).where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, length))).alias("words"))
            .distinct())


def with_rarest(passages: DataFrame, index: DataFrame) -> DataFrame:
    """Passages all of whose words are in the index, with the place of the rarest and of the next rarest word.

    ``first`` and ``second`` are (n, word, offset); ``second`` is null where all words are the same.
    """
    counts = index.groupBy("word").agg(F.count("*").alias("n"))
    places = (passages.select("passage", F.posexplode("words").alias("offset", "w"))
              .select("passage", F.xxhash64("w").alias("word"), "offset").join(counts, "word", "left"))
    ranked = places.groupBy("passage").agg(
        F.sort_array(F.collect_list(F.struct("n", "word", "offset"))).alias("ranked"), F.bool_and(F.expr("n is not null")).alias("found"))
    return passages.join(ranked.where("found").select(
        "passage", F.get("ranked", F.lit(0)).alias("first"),
        F.get(F.filter("ranked", lambda r: r["word"] != F.get("ranked", F.lit(0))["word"]), F.lit(0)).alias("second")), "passage")


def candidates(index: DataFrame, passages: DataFrame, slack: int = SLACK) -> DataFrame:
    """Places ``doc``, ``at`` of a passage's rarest word that have its next rarest word in reach."""
    led = index.join(passages.withColumn("word", F.col("first.word")), "word").select(
        "doc", "at", "passage", "words", F.col("first.offset").alias("offset"), "second")
    reach = F.size("words") + (slack - 1)
    cells = F.array_distinct(F.array(F.floor((F.col("at") - reach) / CELL), F.floor((F.col("at") + reach) / CELL)))
    pairs = led.where("second is not null").withColumn("cell", F.explode(cells)).withColumn("word", F.col("second.word"))
    others = index.join(passages.select(F.col("second.word").alias("word")).distinct(), "word", "left_semi").select(
        F.col("doc").alias("o_doc"), F.col("word").alias("o_word"), F.col("at").alias("o_at"), F.floor(F.col("at") / CELL).alias("o_cell"))
    near = pairs.join(others, (F.col("doc") == F.col("o_doc")) & (F.col("word") == F.col("o_word"))
                      & (F.col("cell") == F.col("o_cell")) & (F.abs(F.col("o_at") - F.col("at")) <= reach), "left_semi")
    columns = ["doc", "at", "passage", "words", "offset"]
    return near.select(columns).union(led.where("second is null").select(columns))


def covered(spans: Column) -> Column:
    """Number of positions in the union of spans (start, end), which are sorted by start."""
    fold = F.aggregate(
        spans, F.struct(F.lit(0).alias("until"), F.lit(0).alias("n")),
        lambda s, x: F.struct(F.greatest(s["until"], x["end"]).alias("until"),
                              (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["until"]), F.lit(0))).alias("n")))
    return fold["n"].cast("long")


def find_passages(docs: DataFrame, items: DataFrame, length: int = PASSAGE, slack: int = SLACK) -> tuple[DataFrame, DataFrame]:
    """Benchmark passages in documents: a table of hit words, and one of the items found.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns do
    not matter.  Both results name a text by ``doc`` and ``text_hash`` (see ``document_key``), so
    repeated rows share theirs and two texts under one id are told apart.

    The first has ``n_hit``, the number of words in exact occurrences.  The second has a row for
    each ``item_id`` found: ``exact`` if one of its passages occurs word for word, else all words of
    one lie within ``slack`` more words than it has, in any order.  Null and empty texts
    match nothing.  Items with the same id are one item; one without an id has a null ``item_id``.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "decontamination")
    index = build_index(docs, f"{folder}/index")
    owners = stage(spark, passages_of(items, length), f"{folder}/owners")
    passages = stage(spark, owners.select("words").distinct().withColumn("passage", F.monotonically_increasing_id()),
                     f"{folder}/passages")
    searched = stage(spark, with_rarest(passages, index), f"{folder}/searched")
    places = (candidates(index, searched, slack).groupBy("doc")
              .agg(F.collect_set(F.struct("at", "passage", "words", "offset")).alias("places")))
    places = stage(spark, places, f"{folder}/places")

    texts = docs.select(document_key().alias("doc"), F.xxhash64("text").alias("text_hash"), "text")
    start = lambda p: p["at"] - p["offset"]
    read = texts.join(places, "doc").withColumn("w", words_of("text"))
    exact = F.filter("places", lambda p: (start(p) >= 0) & (F.slice("w", F.greatest(start(p), F.lit(0)) + 1, F.size(p["words"])) == p["words"]))
    near = F.filter("places", lambda p: F.exists(
        F.sequence(F.greatest(p["at"] - F.size(p["words"]) - (slack - 1), F.lit(0)), p["at"]),
        lambda s: F.size(F.array_except(p["words"], F.slice("w", s + 1, F.size(p["words"]) + slack))) == 0))
    read = read.select("doc", "text_hash", exact.alias("exact"), near.alias("near")).dropDuplicates(["doc", "text_hash"])
    spans = F.array_sort(F.transform("exact", lambda p: F.struct(start(p).alias("start"), (start(p) + F.size(p["words"])).alias("end"))))
    read = stage(spark, read.select(
        "doc", "text_hash", covered(spans).alias("n_hit"),
        F.array_distinct(F.concat(F.transform("exact", lambda p: F.struct(p["passage"].alias("passage"), F.lit(True).alias("exact"))),
                                  F.transform("near", lambda p: F.struct(p["passage"].alias("passage"), F.lit(False).alias("exact"))))).alias("found")),
        f"{folder}/matches")
    owners = owners.join(passages, "words").select("passage", "item_id")
    found = (read.select("doc", "text_hash", F.explode("found").alias("f")).select("doc", "text_hash", "f.*")
             .join(owners, "passage").groupBy("doc", "text_hash", "item_id").agg(F.bool_or("exact").alias("exact")))
    return read.select("doc", "text_hash", "n_hit"), found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits, found = find_passages(docs, read_table(spark, folder, "benchmark").select("item_id", "text"))
    key = ["doc", "text_hash"]
    items = found.where("item_id is not null").groupBy(key).agg(
        F.count_if("exact").alias("n_items"), F.count("*").alias("n_near_items"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id").cast("string")))), ",").alias("ids"))
    rows = docs.select("doc_id", document_key().alias("doc"), F.xxhash64("text").alias("text_hash"),
                       F.size(words_of("text")).cast("long").alias("n_words"))
    none = F.lit(0).cast("long")
    return rows.join(hits, key, "left").join(items, key, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"), (F.coalesce("n_hit", none) > 0).alias("contaminated"),
        F.coalesce("n_near_items", none).alias("n_near_items"))
