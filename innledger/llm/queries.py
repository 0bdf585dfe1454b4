"""Predefined ``(spark, data_dir)`` queries over the corpus tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from innledger.llm import (
    chat,
    decontamination,
    language,
    lm_scoring,
    neighbours,
    packing,
    pii,
    secret_scan,
    simhash,
    tokens,
    toxicity,
)
from innledger.llm.expressions import extract_substrings
from innledger.llm.secret_examples import generate_synthetic_findings
from innledger.sources.exports import export_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(export_path(data_dir, table))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _with_holdout_flag(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.drop("doc_id").columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 4/5 of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    tagged = toxicity.tag_toxicity(
        documents, toxicity.fit_from_document_labels(documents, labels)
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return _with_holdout_flag(
        tagged.select("doc_id", "score", predicted, "spans"), held_out
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each piece's placement in the training sequences and a checksum of its token ids."""
    tokenizer_path = tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_folder)
    pieces = tokens.tokenize_and_chunk(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its redacted spans."""

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    return pii.sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(format_spans([*pii.PATTERNS]), 256).alias("base_sha256"),
        format_spans([*pii.PATTERNS, "generalised", "removed"]).alias("spans"),
    )


def compute_conversation_digests(formatted_chats: DataFrame) -> DataFrame:
    """Parse formatted chats and hash each conversation's turns and the text in its loss spans.

    Parts are parsed independently. SHA-256 digests cannot be merged, so the parts are concatenated
    per conversation before hashing.
    """
    text = col("text")
    loss_text = array_join(
        transform(extract_substrings(text, col("loss_spans")), chat.unescape), ""
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    hash_inputs = array_join(lines, "").alias("lines"), "loss"
    parts = formatted_chats.withColumns(
        {"turns": chat.parse_turns(text), "loss": loss_text}
    ).select(
        "conv_id",
        size("turns").alias("n_turns"),
        length("loss").alias("loss_chars"),
        length(text).alias("formatted_chars"),
        struct(col("part").isNull(), "part", *hash_inputs).alias("inputs"),
    )
    conversations = parts.groupBy("conv_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        ),
        sort_array(collect_list("inputs")).alias("inputs"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("inputs.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(array_join("inputs.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on 3/4 of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(documents.filter(~held_out))
    return _with_holdout_flag(language.identify_languages(documents, model), held_out)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(documents, matches)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and locations of credentials in each document."""
    forest = secret_scan.SecretForest.fit(generate_synthetic_findings(spark))
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), forest, "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    return simhash.find_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    held_out = _in_fold(2, 7)
    scores = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return _with_holdout_flag(scores.select(*columns), held_out)
