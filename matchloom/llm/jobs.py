"""Jobs that run each corpus operator on a source directory with the production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchloom.llm import exact, tokenization
from matchloom.llm.embeddings import embedding_groups
from matchloom.llm.extraction import extract_main_text
from matchloom.llm.jaccard import jaccard_groups
from matchloom.llm.mixing import mixture
from matchloom.llm.quality import importance_sample
from matchloom.llm.substrings import remove_repeated_passages
from matchloom.llm.suffixes import remove_repeated_bytes
from matchloom.llm.tables import read_corpus
from matchloom.llm.url_filter import classify_urls
from matchloom.llm.vocabulary import Vocabulary

ALLOWED_URLS = ["example.net/en/", "org/fr/"]
BLOCKED_URLS = ["net/", "example.com/de/"]
PIECE_MODEL = "piece_bpe_32k.model"

_TOTAL_SPAN_LENGTH = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages with no matching rule are allowed."""
    return classify_urls(
        read_corpus(spark, source, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(read_corpus(spark, source, "pages"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute importance weights against the documents labelled good, and flag the documents resampling keeps."""
    return importance_sample(
        read_corpus(spark, source, "documents"), read_corpus(spark, source, "labels")
    )


def sampled_tokens(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Sample a tokenization of each document and check that it decodes to the original text."""
    return tokenize_and_verify(
        read_corpus(spark, source, "documents").select("doc_id", "text"), model_file
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 35-word passages. Return removed word counts and a digest of the space-joined remainder."""
    return remove_repeated_passages(
        read_corpus(spark, source, "documents"), window=35
    ).selectExpr(
        "doc_id",
        "n_words",
        f"{_TOTAL_SPAN_LENGTH} AS n_removed",
        r"sha2(trim(regexp_replace(text, r'\s{2,}|[\x09-\x0D]', ' ')), 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_groups(
        read_corpus(spark, source, "documents"), shingle_words=3, threshold=0.9
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with nearly uniform source weights."""
    return mixture(read_corpus(spark, source, "documents"))


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return removed byte counts and a digest of the remainder."""
    return remove_repeated_bytes(
        read_corpus(spark, source, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_TOTAL_SPAN_LENGTH} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's component and link count at a cosine similarity threshold of 0.9."""
    return embedding_groups(read_corpus(spark, source, "embeddings"), threshold=0.9)


def equal_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, filling in the digests that prefiltering skipped."""
    docs = read_corpus(spark, source, "documents")
    groups = exact.exact_duplicates(docs)
    singletons = groups.filter("text_sha256 IS NULL").drop("text_sha256")
    singletons = singletons.join(
        exact.compute_fingerprints(docs), ["doc_id", *exact.PREFILTER_KEY]
    )
    with_digests = groups.filter("text_sha256 IS NOT NULL").unionByName(singletons)
    return with_digests.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def tokenize_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the tokens decode to the text).

    By default, the model is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    encoded = tokenization.encode(docs, vocabulary, verify=True)
    return encoded.withColumn(
        "n_tokens", expr("bigint(coalesce(array_size(token_ids), 0))")
    )
