"""Jobs that load documents and vectors into tables, and migrate them between tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    uuid,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from siftyard.functions.json_values import (
    as_text,
    coerce_double,
    is_object,
    parse_fields,
)
from siftyard.functions.vectors import vector_validation_error
from siftyard.operators.changes import delete_by_key, latest_per_key, replace_by_key
from siftyard.operators.conformance import coerce
from siftyard.plans.evaluation import evaluate_once, union_all
from siftyard.plans.scratch import materialize, scratch_folder
from siftyard.sources.csv_files import read_csv
from siftyard.sources.tables import (
    SCHEMAS,
    read_collection,
    read_table,
    table_path,
    write_table,
)
from siftyard.sources.versions import read_current, write_version
from siftyard.streaming.merged_table import MergedTable
from siftyard.streaming.runner import (
    StreamSettings,
    append_batch,
    for_each_batch,
    persisted,
    read_table_stream,
)

MISSING_TEXT_PLACEHOLDER = "null"
VECTOR_DIMS = 50
GOOD_RATING_THRESHOLD = 4.0

REVIEW_MAPPING = {
    "rating": "double",
    "product_id": "long",
    "created_at": "date",
    "content": "text",
    "author.first_name": "text",
    "author.last_name": "text",
    "author.email": "text",
}

_STORE_SCHEMA = """
    request_id bigint, index_name string, doc_id string, stored_id string, version bigint,
    body string"""


def run_csv_load(
    spark: SparkSession, input_dir: str, table_dir: str, multiline: bool | None = None
) -> DataFrame:
    """Append employee CSV rows to a table, generating a ``doc_id`` for each row.

    Null and empty strings are replaced with a placeholder. Missing numbers and booleans stay null
    to preserve their column types. Returns the full table.
    """
    employees = read_csv(
        spark, input_dir, SCHEMAS["employee_records"], multiline=multiline
    )
    filled = employees.fillna(MISSING_TEXT_PLACEHOLDER).replace(
        "", MISSING_TEXT_PLACEHOLDER
    )
    return write_table(
        filled.select(uuid().alias("doc_id"), "*"), table_dir, mode="append"
    )


def get_document_store(spark: SparkSession, store_dir: str) -> MergedTable:
    """Return the store holding the latest body and request count per collection and document ID."""

    def merge_versions(documents: DataFrame) -> DataFrame:
        merged = documents.groupBy("index_name", "stored_id").agg(
            max_by(struct("request_id", "doc_id", "body"), "request_id").alias("last"),
            F.sum("version").alias("version"),
        )
        return merged.select(
            "last.request_id",
            "index_name",
            "last.doc_id",
            "stored_id",
            "version",
            "last.body",
        )

    return MergedTable(spark, store_dir, _STORE_SCHEMA, merge_versions)


def start_document_load(
    spark: SparkSession,
    requests_dir: str,
    store_dir: str,
    rejects_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Stream requests into the document store, upserting by ID and generating missing IDs.

    Requests whose body is not a JSON object are written to ``rejects_dir`` and not applied.
    """
    store = get_document_store(spark, store_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch.withColumn("valid", is_object("body"))) as requests:
            append_batch(
                requests.filter("NOT valid").drop("valid"), rejects_dir, batch_id
            )
            documents = requests.filter("valid").withColumns(
                {"stored_id": _resolve_stored_id(), "version": lit(1).cast("long")}
            )
            store.merge(documents, batch_id)

    request_stream = read_table_stream(
        spark, requests_dir, SCHEMAS["raw_documents"], settings
    )
    return for_each_batch(request_stream, process_batch, settings)


def run_vector_load(
    vectors: DataFrame, store_dir: str, rejects_dir: str, dims: int = VECTOR_DIMS
) -> DataFrame:
    """Upsert valid vectors by ID, creating the store if it does not exist.

    Invalid vectors are written to ``rejects_dir`` with their validation error. Returns the status
    of every input row.
    """
    status = coalesce(vector_validation_error("vector", dims), lit("stored"))
    validated = evaluate_once(
        vectors.select("vector_id", "name", "vector"), status=status
    )
    write_version(validated.filter(col("status") != "stored"), rejects_dir)
    accepted = validated.filter(col("status") == "stored").drop("status")
    _upsert_into_table(store_dir, accepted, "vector_id")
    return validated.select(
        "vector_id", "name", array_size("vector").alias("dims"), "status"
    )


def run_review_load(requests: DataFrame, table_dir: str, rejects_dir: str) -> DataFrame:
    """Coerce raw reviews to their declared types and upsert the latest valid review per ID.

    The review with the highest ``request_id`` is kept regardless of load order. Requests that fail
    validation are added to ``rejects_dir`` with their body and rejection reason.

    Returns every request with its ``status``, ``strict_ok`` and typed ``document``.
    """
    is_ok = col("status") == "ok"
    coerced = coerce(
        requests.select("request_id", "doc_id", "body"), "body", REVIEW_MAPPING
    )
    validated = materialize(coerced.withColumn("body", when(~is_ok, col("body"))))
    reviews = validated.filter(is_ok).select(
        _resolve_stored_id().alias("doc_id"), "request_id", "document.*"
    )
    existing = read_current(requests.sparkSession, table_dir, reviews.schema)
    matched = existing.join(reviews.select("doc_id").distinct(), "doc_id", "left_semi")
    latest = latest_per_key(union_all([reviews, matched]), ["doc_id"], ["request_id"])
    write_version(
        union_all([delete_by_key(existing, reviews, "doc_id"), latest]), table_dir
    )
    rejects = validated.filter(~is_ok).selectExpr(
        "request_id", "doc_id", "body", "status AS reason"
    )
    _upsert_into_table(rejects_dir, rejects, "request_id")
    return validated.drop("body")


def run_review_reindex(requests: DataFrame, destination_dir: str) -> DataFrame:
    """Upsert highly rated reviews by ID into a table with a different schema.

    Only the latest version of each review is considered. ``product_id`` and ``created_at`` are
    stored as strings, ``content`` is renamed to ``comment``, and all other body fields except
    ``rating`` are dropped. Returns the destination table.
    """
    fields = parse_fields("body", ["rating", "product_id", "created_at", "content"])
    parsed = evaluate_once(requests.filter("doc_id IS NOT NULL"), review=fields)
    rating = coerce_double("review.rating")
    target_struct = struct(
        rating.alias("rating"),
        as_text("review.product_id").alias("product_id"),
        as_text("review.created_at").alias("created_at"),
        as_text("review.content").alias("comment"),
    )
    # A low-rated version must still supersede earlier ones, but its payload need not be shuffled.
    versions = parsed.filter("review IS NOT NULL").select(
        "doc_id",
        "request_id",
        when(rating >= GOOD_RATING_THRESHOLD, target_struct).alias("copy"),
    )
    latest = latest_per_key(versions, ["doc_id"], ["request_id"])
    highly_rated = latest.filter(col("copy").isNotNull()).select("doc_id", "copy.*")
    return _upsert_into_table(destination_dir, highly_rated, "doc_id")


def document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load to completion and return the stored documents."""
    scratch_dir = scratch_folder(spark)
    requests_dir = table_path(data_dir, "raw_documents")
    store_dir = f"{scratch_dir}/store"
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    query = start_document_load(
        spark, requests_dir, store_dir, f"{scratch_dir}/rejects", settings
    )
    query.awaitTermination()
    return get_document_store(spark, store_dir).read()


def vector_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each input vector: ``stored`` or its validation error."""
    vectors = read_table(spark, data_dir, "named_vectors")
    return run_vector_load(vectors, scratch_folder(spark), scratch_folder(spark))


def reviews_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and typed values of every review request."""
    requests = read_collection(spark, data_dir, "reviews")
    return run_review_load(
        requests, scratch_folder(spark), scratch_folder(spark)
    ).select(
        "request_id",
        "status",
        "strict_ok",
        *(
            f"document.{name}"
            for name in ("rating", "product_id", "created_at", "content")
        ),
        col("document.author.email").alias("author_email"),
    )


def reviews_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex highly rated reviews and return the destination table."""
    return run_review_reindex(
        read_collection(spark, data_dir, "reviews"), scratch_folder(spark)
    )


def _resolve_stored_id() -> Column:
    """Return ``doc_id``, falling back to a hash of ``request_id`` that is stable across replays."""
    request_hash = sha2(concat(lit("request:"), col("request_id").cast("string")), 256)
    return coalesce("doc_id", substring(request_hash, 1, 32))


def _upsert_into_table(table_dir: str, updates: DataFrame, key: str) -> DataFrame:
    existing = read_current(updates.sparkSession, table_dir, updates.schema)
    return write_version(replace_by_key(existing, updates, key), table_dir)
