"""Ready-to-run corpus jobs, each ``(spark, tables_dir) -> DataFrame`` over the whole table.

They apply the package's operators with production settings and return their results in a
compact form: checksums instead of token ids and texts.  ``TOKENIZER_DIR`` names the folder of
the tokenizers' files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import materialize, new_work_dir
from ..tables import table_path
from . import (bpe, languages, lexical_search, near_duplicates, packing, phrases, quality_model, quality_rules, text_measures, token_files, url_filter,
               vector_duplicates, vector_search)
from .tokens import read_tokenizer

END_ID = 2               # closes each document in token files
SEQUENCE_END_ID = 1      # closes each document in packed sequences
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BITS = 3, 3
LIKELY_GOOD = 0.3
SCALE, BEST = 1024, 10
PARALLEL = 0.95          # the least cosine of near copies
BEST_PHRASES = 2000

# Sites that are in or out whatever else an address says; the longest fitting one decides.
SITES = [url_filter.Rule("||net/", "block", rank=2), url_filter.Rule("||example.net/en/", "allow", rank=2),
         url_filter.Rule("||example.com/de/", "block", rank=2), url_filter.Rule("||org/fr/", "allow", rank=2)]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _held_out() -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def token_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read every document back from them."""
    docs = _table(spark, tables_dir, "documents")
    shards = token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), END_ID, new_work_dir(spark, "tokens"), vocabulary=49_408)
    return token_files.read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = _table(spark, tables_dir, "documents") if docs is None else docs
    pieces = packing.cut_documents(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_END_ID, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(pieces, SEQUENCE_TOKENS, new_work_dir(spark, "packing"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it passes the proven quality rules."""
    docs = text_measures.measure_texts(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    docs = materialize(docs, f"{new_work_dir(spark, 'quality')}/measures")
    cutoffs = quality_rules.choose_cutoffs(docs, _table(spark, tables_dir, "labels"))
    return docs.withColumns({"base_failed": quality_rules.base_failed(), "kept": quality_rules.keeps(cutoffs)})


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    machine = quality_model.train(docs, labels.filter(~_held_out()), metadata=["n_chars"])
    return quality_model.score_quality(docs, machine, metadata=["n_chars"]).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LIKELY_GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by compression."""
    docs = _table(spark, tables_dir, "documents")
    dictionaries = languages.learn_dictionaries(docs.filter(~_held_out()))
    found = languages.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_margin").alias("score"), F.col("lang_accepted").alias("accepted"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-pair merges and decode it again."""
    spec = _tokenizer("byte_bpe_50k.json")
    out = bpe.bpe_decode(bpe.bpe_encode(_table(spark, tables_dir, "documents"), spec), spec)
    return out.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its group of near copies."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS, new_work_dir(spark, "simhash"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the site rule that said so."""
    out = url_filter.judge_urls(_table(spark, tables_dir, "pages"), SITES + url_filter.UNWANTED, new_work_dir(spark, "addresses"))
    site = F.col("rule").isin([r.name for r in SITES])
    return out.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.when(~site, F.col("rule")).alias("pattern"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, exactly."""
    folder = new_work_dir(spark, "vectors")
    vectors = materialize(vector_search.whole_vectors(_table(spark, tables_dir, "embeddings"), "embedding", SCALE), f"{folder}/vectors")
    return vector_search.top_k(vectors, vectors.filter("vec_id % 100 = 0"), BEST, folder)


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test passages."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), BEST, new_work_dir(spark, "lexical"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near copies and the first vector of its group."""
    return vector_duplicates.link_vectors(_table(spark, tables_dir, "embeddings"), "embedding", PARALLEL, new_work_dir(spark, "vector-groups"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    found = phrases.mine_phrases(_table(spark, tables_dir, "documents"), BEST_PHRASES, new_work_dir(spark, "phrases"))
    return found.withColumn("rank", F.col("rank").cast("long"))
