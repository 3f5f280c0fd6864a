"""Jobs that modify the product catalogue: bulk loads, stock movements and update/delete by query.

Each job writes a new version to ``catalogue_dir``, which may also be the source directory. Output
is cast to the catalogue's declared types, so jobs can be chained. With ``advance_versions``, stock
jobs increment ``seq_no`` once per change, so an update that still expects an earlier version
results in a version conflict.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    transform,
    when,
)

from siftyard.functions.json_values import (
    as_boolean,
    as_long,
    as_string,
    coerce_time,
    elements,
    parse_fields,
)
from siftyard.functions.predicates import all_of, none_of
from siftyard.operators.action_log import (
    apply_actions,
    validate_actions,
    validate_versioned_updates,
)
from siftyard.operators.changes import (
    delete_by_key,
    delete_where,
    patch_by_key,
    apply_update_results,
    update_by_key,
    update_where,
)
from siftyard.plans.evaluation import evaluate_once, union_all
from siftyard.plans.scratch import materialize, scratch_folder
from siftyard.sources.bulk_files import parse_bulk_lines, read_bulk_files
from siftyard.sources.tables import SCHEMAS, as_struct_type, read_table
from siftyard.sources.versions import read_current, write_version

TABLE_NAME = "products"
# Defaults for the row inserted when a returned product is missing from the catalogue.
DEFAULT_NAME = "Blender"
DEFAULT_PRICE = 399
DEFAULT_STOCK = 5
RETURN_STATUSES = ("cancelled", "returned")

_KEY, _VERSION = "product_id", "seq_no"
_FILE_ORDER = ["file_name", "line_no"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeReport:
    """The written catalogue and the number of actions or rows per outcome.

    After a bulk load, ``touched`` contains the ``product_id`` of every valid action.
    """

    catalogue: DataFrame
    counts: dict[str, int]
    touched: DataFrame | None = None


def run_bulk_load(
    spark: SparkSession, bulk_dir: str, catalogue_dir: str, rejects_dir: str
) -> ChangeReport:
    """Apply a directory of bulk files to the catalogue, ordered by file name and line number.

    Malformed action/document pairs and failed actions are written to ``rejects_dir`` with a reason
    and do not affect other actions. Actions targeting other tables are ignored, and values of the
    wrong type become null. The catalogue is updated atomically in the final step.
    """
    pairs = read_bulk_files(spark, bulk_dir, TABLE_NAME)
    products = read_current(spark, catalogue_dir, SCHEMAS[TABLE_NAME])
    validated = validate_actions(
        products, _select_product_actions(pairs), _KEY, _FILE_ORDER
    )
    accepted = validated.filter("error IS NULL")
    failed = validated.filter("error IS NOT NULL").withColumnRenamed("error", "reason")
    malformed = pairs.filter("status != 'ok'").withColumnRenamed("status", "reason")
    rejects = union_all([malformed, failed]).select(
        *_FILE_ORDER, "action", "document", "reason"
    )
    counts = {
        "succeeded": accepted.count(),
        "failed": write_version(rejects, rejects_dir).count(),
    }
    updated = apply_actions(
        products, _parse_action_documents(accepted), _KEY, _FILE_ORDER, _VERSION
    )
    report = _build_change_report(_write_catalogue(updated, catalogue_dir), **counts)
    return replace(report, touched=_select_product_actions(pairs).select(_KEY))


def run_bulk_validation(
    lines: DataFrame, changes_dir: str, rejects_dir: str
) -> DataFrame:
    """Validate bulk action/document pairs and return every pair with its status.

    Valid pairs are written to ``changes_dir`` and invalid pairs to ``rejects_dir``.
    """
    pairs = materialize(
        parse_bulk_lines(lines, TABLE_NAME).withColumnRenamed("id", _KEY)
    )
    is_ok = col("status") == "ok"
    position_cols = [*_FILE_ORDER, "action_no"]
    write_version(pairs.filter(is_ok).drop("action", "status"), changes_dir)
    write_version(
        pairs.filter(~is_ok).select(*position_cols, "status", "action", "document"),
        rejects_dir,
    )
    document = when(is_ok, col("document")).alias("document")
    return pairs.select(*position_cols, "status", "op", "target_table", _KEY, document)


def run_versioned_updates(
    products: DataFrame, lines: DataFrame, catalogue_dir: str, conflicts_dir: str
) -> DataFrame:
    """Apply bulk updates whose ``if_seq_no`` matches the current version (optimistic locking).

    Writes the new catalogue and the conflicting updates, and returns the outcome of each update.
    """
    actions = _select_product_actions(parse_bulk_lines(lines, TABLE_NAME))
    updates = materialize(actions.filter("op = 'update' AND if_seq_no IS NOT NULL"))
    outcomes = validate_versioned_updates(
        products, updates, _KEY, _FILE_ORDER, _VERSION, "if_seq_no"
    )
    outcomes = materialize(outcomes.withColumnRenamed("version_after", "seq_no_after"))
    validated = updates.join(outcomes.drop(_KEY), _FILE_ORDER)
    applied = _parse_action_documents(validated.filter(col("outcome") == "applied"))
    write_version(validated.filter(col("outcome") == "conflict"), conflicts_dir)
    _write_catalogue(
        apply_actions(products, applied, _KEY, _FILE_ORDER, _VERSION), catalogue_dir
    )
    return outcomes.select(*_FILE_ORDER, _KEY, "outcome", "seq_no_after")


def run_stock_subtraction(
    products: DataFrame,
    orders: DataFrame,
    catalogue_dir: str,
    advance_versions: bool = False,
) -> DataFrame:
    """Subtract ordered quantities from stock. Stock may go negative, and null stock stays null."""
    grouped = _explode_order_lines(orders).groupBy(_KEY)
    sales = grouped.agg(
        F.sum("quantity").alias("quantity_sold"), count("quantity").alias("sales")
    )
    quantity = coalesce("quantity_sold", lit(0))
    assignments = {"in_stock": col("in_stock") - quantity} | _increment_version(
        col("sales"), advance_versions
    )
    updated = update_by_key(products, materialize(sales), _KEY, assignments)
    _write_catalogue(apply_update_results(updated, products.columns), catalogue_dir)
    return updated.select(_KEY, quantity.alias("quantity_sold"), "in_stock")


def run_guarded_decrement(
    products: DataFrame,
    orders: DataFrame,
    catalogue_dir: str,
    advance_versions: bool = False,
) -> DataFrame:
    """Decrement stock once per order line, down to zero; delete ordered products already negative.

    Each request is conditional on the current stock, but a decrement never makes stock negative,
    so the number of requests is enough to determine the result.
    """
    stock = col("in_stock")
    decrement = least(stock, col("requests"))
    updated = update_by_key(
        products,
        materialize(_count_requests_per_product(orders)),
        _KEY,
        {"in_stock": stock - decrement}
        | _increment_version(decrement, advance_versions),
        delete_if=stock < 0,
        skip_if=none_of(stock > 0),
    )
    _write_catalogue(apply_update_results(updated, products.columns), catalogue_dir)
    return updated.select(_KEY, "requests", "outcome", "in_stock").fillna(
        {"requests": 0}
    )


def run_return_upserts(
    products: DataFrame,
    orders: DataFrame,
    catalogue_dir: str,
    advance_versions: bool = False,
) -> DataFrame:
    """Upsert products, incrementing stock once per cancelled or returned order line.

    The first return of an unknown product inserts the default row; later ones increment its stock.
    """
    returns = _count_requests_per_product(
        orders.filter(col("status").isin(*RETURN_STATUSES))
    )
    request_count = col("requests")
    updated = update_by_key(
        products,
        materialize(returns),
        _KEY,
        {"in_stock": col("in_stock") + request_count}
        | _increment_version(request_count, advance_versions),
        insert={
            "name": lit(DEFAULT_NAME),
            "price": lit(DEFAULT_PRICE),
            "in_stock": request_count - 1 + DEFAULT_STOCK,
            _VERSION: request_count - 1 if advance_versions else lit(0),
        },
    )
    _write_catalogue(apply_update_results(updated, products.columns), catalogue_dir)
    return updated.select(_KEY, "name", "price", "in_stock", "outcome")


def run_stock_upkeep(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    catalogue_dir: str,
    conflicts_dir: str,
) -> DataFrame:
    """Decrement stock for ordered items, then apply the versioned bulk updates.

    Every decrement advances the product's version, so a stale update is written to
    ``conflicts_dir`` instead of overwriting the stock. Returns a change summary for each product.
    """
    spark = products.sparkSession
    run_guarded_decrement(products, orders, catalogue_dir, advance_versions=True)
    decremented = read_current(spark, catalogue_dir)
    outcomes = run_versioned_updates(decremented, lines, catalogue_dir, conflicts_dir)
    outcome_counts = outcomes.groupBy(_KEY).agg(
        count_if(col("outcome") == "applied").alias("applied"),
        count_if(col("outcome") == "conflict").alias("conflicts"),
    )
    final_state = read_current(spark, catalogue_dir).select(_KEY, "in_stock", _VERSION)
    decrements = col(_VERSION) - col("first_version") - col("applied")
    return (
        products.select(_KEY, col(_VERSION).alias("first_version"))
        .join(final_state, _KEY, "left")
        .join(outcome_counts, _KEY, "left")
        .fillna(0, ["applied", "conflicts"])
        .select(
            _KEY,
            col(_VERSION).isNull().alias("deleted"),
            coalesce(decrements, lit(0)).alias("decrements"),
            *("applied", "conflicts", "in_stock", _VERSION),
        )
    )


def run_clearance(products: DataFrame, catalogue_dir: str) -> ChangeReport:
    """Delete inactive products, then decrement the stock of every remaining product by one."""
    remaining = delete_where(products, ~col("is_active"))
    assignments = {
        "in_stock": col("in_stock").cast("long") - 1,
        _VERSION: col(_VERSION) + 1,
    }
    catalogue = _write_catalogue(
        update_where(remaining, all_of(), assignments), catalogue_dir
    )
    updated_count = catalogue.count()
    return _build_change_report(
        catalogue, deleted=products.count() - updated_count, updated=updated_count
    )


def run_sales_patch(
    products: DataFrame, orders: DataFrame, catalogue_dir: str
) -> DataFrame:
    """Mark every ordered product active and add its latest purchase time as ``last_sold``."""
    sales = orders.select("purchased_at", explode("lines.product_id").alias(_KEY))
    patches = sales.groupBy(_KEY).agg(
        lit(True).alias("is_active"), F.max("purchased_at").alias("last_sold")
    )
    return _write_catalogue(
        patch_by_key(products, materialize(patches), _KEY), catalogue_dir
    )


def run_delisting(
    products: DataFrame, keys: DataFrame, catalogue_dir: str
) -> ChangeReport:
    """Delete products whose ``product_id`` is in ``keys``, ignoring unknown and duplicate IDs."""
    catalogue = _write_catalogue(delete_by_key(products, keys, _KEY), catalogue_dir)
    return _build_change_report(catalogue, deleted=products.count() - catalogue.count())


def bulk_file_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of bulk lines with its status and, if valid, its parsed action."""
    lines = read_table(spark, data_dir, "bulk_lines")
    return run_bulk_validation(lines, scratch_folder(spark), scratch_folder(spark))


def versioned_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each versioned update: applied, conflict or missing product."""
    products, lines = (
        read_table(spark, data_dir, name) for name in (TABLE_NAME, "bulk_lines")
    )
    return run_versioned_updates(
        products, lines, scratch_folder(spark), scratch_folder(spark)
    )


def stock_subtract_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold and remaining stock for each product."""
    return run_stock_subtraction(
        *_read_products_and_orders(spark, data_dir), scratch_folder(spark)
    )


def stock_guarded_decrement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's outcome after applying order lines as conditional stock decrements."""
    outcomes = run_guarded_decrement(
        *_read_products_and_orders(spark, data_dir), scratch_folder(spark)
    )
    return outcomes.withColumn("in_stock", col("in_stock").cast("int"))


def versioned_stock_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decrement, applied and conflict counts, plus final stock and version, per product."""
    inputs = *_read_products_and_orders(spark, data_dir), read_table(
        spark, data_dir, "bulk_lines"
    )
    outcomes = run_stock_upkeep(*inputs, scratch_folder(spark), scratch_folder(spark))
    return outcomes.withColumn("in_stock", col("in_stock").cast("int"))


def stock_upsert_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all returned items and return the catalogue with each product's outcome."""
    return run_return_upserts(
        *_read_products_and_orders(spark, data_dir), scratch_folder(spark)
    )


def products_change_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after deleting inactive products and decrementing remaining stock."""
    report = run_clearance(
        read_table(spark, data_dir, TABLE_NAME), scratch_folder(spark)
    )
    return report.catalogue.select(_KEY, "name", "is_active", "in_stock", _VERSION)


def products_patch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with ordered products marked active and ``last_sold`` added."""
    patched = run_sales_patch(
        *_read_products_and_orders(spark, data_dir), scratch_folder(spark)
    )
    return patched.select(_KEY, "name", "is_active", "last_sold")


def products_delete_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after deleting products that appear in any returned order."""
    products, orders = _read_products_and_orders(spark, data_dir)
    returned_lines = _explode_order_lines(orders.filter(col("status") == "returned"))
    report = run_delisting(products, returned_lines, scratch_folder(spark))
    return report.catalogue.select(_KEY, "name", "in_stock")


def _write_catalogue(products: DataFrame, catalogue_dir: str) -> DataFrame:
    schema_fields = (
        field
        for field in as_struct_type(SCHEMAS[TABLE_NAME])
        if field.name in products.columns
    )
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in schema_fields
    }
    return write_version(products.withColumns(casts), catalogue_dir)


def _increment_version(change_count: Column, enabled: bool) -> dict[str, Column]:
    return {_VERSION: col(_VERSION) + change_count} if enabled else {}


def _build_change_report(catalogue: DataFrame, **counts: int) -> ChangeReport:
    _log.info("Changed the catalogue: %s", counts)
    return ChangeReport(catalogue, counts)


def _read_products_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, TABLE_NAME), read_table(
        spark, data_dir, "shop_orders"
    )


def _explode_order_lines(orders: DataFrame) -> DataFrame:
    return orders.select(explode("lines").alias("line")).select("line.*")


def _count_requests_per_product(orders: DataFrame) -> DataFrame:
    return _explode_order_lines(orders).groupBy(_KEY).agg(count("*").alias("requests"))


def _select_product_actions(pairs: DataFrame) -> DataFrame:
    product_actions = pairs.filter(col("target_table") == TABLE_NAME).withColumnRenamed(
        "id", _KEY
    )
    return product_actions.select(
        _KEY, *_FILE_ORDER, "op", "if_seq_no", "action", "document"
    )


def _parse_action_documents(actions: DataFrame) -> DataFrame:
    """Parse each JSON document into a product struct and list the fields present in ``given``."""
    parsers = {
        "name": as_string,
        "description": as_string,
        "price": lambda value: as_long(value).try_cast("int"),
        "in_stock": lambda value: as_long(value).try_cast("int"),
        "is_active": as_boolean,
        "tags": lambda value: transform(elements(value), as_string),
        "created": coerce_time,
    }
    body = col("body")
    return evaluate_once(
        evaluate_once(actions, body=parse_fields("document", parsers)),
        document=struct(
            *(parse(body[name]).alias(name) for name, parse in parsers.items())
        ),
        given=array(*(when(body[name].isNotNull(), name) for name in parsers)),
    ).drop("body")
