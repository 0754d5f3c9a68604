"""The package's operators, each applied to its whole table in the folder ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import decode_documents, encode_documents, vocabulary_pieces
from tidemark.llm.chat import format_conversations, read_back
from tidemark.llm.decontaminate import benchmark_matches
from tidemark.llm.html_text import extract_text
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.line_dedup import drop_duplicate_lines
from tidemark.llm.ngram_join import near_duplicate_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.periodic import repeated_stretches
from tidemark.llm.quality import judge_quality
from tidemark.llm.ranked_search import rank_documents
from tidemark.llm.secret_scan import findings, fit_network, scan_secrets


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ngram_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of five-word shingles and its group of near duplicates."""
    return near_duplicate_groups(spark, _table(spark, root, "documents"))


def line_dedup_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many other documents keep for it, and a digest of the rest."""
    kept = drop_duplicate_lines(spark, _table(spark, root, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its statistics, whether the base rules fail it, and whether it is kept."""
    return judge_quality(spark, _table(spark, root, "documents"), with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its token range, a digest of its ids, and its place in a sequence."""
    return packed_digests(spark, _table(spark, root, "documents"))


def packed_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The packing of ``docs``, with a digest of each piece's ids instead of the ids."""
    pieces, places = pack_documents(spark, docs)
    digests = pieces.select("row_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(places, ["row_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain a benchmark item, with the items and their word edits."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_matches(spark, docs, _table(spark, root, "benchmark"))
    return found.where(F.size("matches") > 0).select("doc_id", "matches")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its learnt text, read back from formatted text."""
    return read_back(format_conversations(turns))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text."""
    return extract_text(_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where licences are named, and the labels of the licence wording it holds."""

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("base.label", "matches.label")).alias("labels"), "score",
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets the fixed patterns find, and all spans with the network's."""
    docs = _table(spark, root, "documents")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "network")
    return scan_secrets(spark, docs, fit_network(findings(docs))).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the token ids and of the text decoded from them."""
    encoded = encode_documents(_table(spark, root, "documents"))
    return decode_documents(encoded, vocabulary_pieces(spark)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the one that repeats most often, and digests.

    Of runs that repeat equally often, the first one counts, and of those the one with the shortest period.
    """

    def more(best: F.Column, run: F.Column) -> F.Column:
        longer = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(longer, run).otherwise(best)

    found = repeated_stretches(docs)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    found = found.withColumn("most", F.aggregate("runs", none, more))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the ten documents that share most with it, by weighted terms."""
    return rank_documents(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))
