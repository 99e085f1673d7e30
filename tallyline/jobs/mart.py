"""Mart jobs: the enriched order table, its reports and the joins that build it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.cells import composite_key as concat_key
from tallyline.jobs import common as C
from tallyline.operators import cleaning, lookups, versions
from tallyline.plans import mart as plan
from tallyline.plans import places
from tallyline.plans.export_store import ExportStore
from tallyline.plans.periods import file_period
from tallyline.plans.stored_mart import StoredMart, remapped_values
from tallyline.schemas import PRESENCE_FLAGS
from tallyline.session import run_dir
from tallyline.sinks.csv import write_numbered_csv
from tallyline.sinks.tables import write_reports as publish


def _lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = ("coupon_lookup", "promoter_lookup", "city_lookup", "place_aliases", "product_lookup")
    return {n: C.lookup_table(spark, tables_dir, n) for n in names}


def build_mart(spark: SparkSession, tables_dir: str) -> plan.MartResult:
    lk = _lookups(spark, tables_dir)
    return plan.order_mart(
        C.current_lines(spark, tables_dir),
        C.affiliate(spark, tables_dir),
        lk["coupon_lookup"],
        lk["promoter_lookup"],
        lk["city_lookup"],
        lk["place_aliases"],
        lk["product_lookup"],
    )


def publish_mart(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    with_csv: bool = True,
    lines: DataFrame | None = None,
    affiliate: DataFrame | None = None,
) -> dict[str, str]:
    """Builds the mart, stores it, writes it as one numbered CSV (``with_csv``) and publishes the
    four reports.

    ``lines`` and ``affiliate`` are the current order lines and the net affiliate table where
    they are kept elsewhere; otherwise they come from the exports. Each stage is written once and
    read back, so no plan is computed twice and a lost executor costs at most one stage.
    """
    lk = _lookups(spark, tables_dir)
    # The enriched lines feed both the mart and the coupon report: write them once.
    _enriched(spark, tables_dir, lines, affiliate).write.mode("overwrite").parquet(f"{out}/enriched")
    enriched = spark.read.parquet(f"{out}/enriched")
    result = plan.finish_mart(
        enriched, lk["city_lookup"], lk["place_aliases"], lk["product_lookup"], lk["promoter_lookup"].columns
    )
    result.mart.write.mode("overwrite").parquet(f"{out}/mart")
    mart = spark.read.parquet(f"{out}/mart")
    paths = {"mart": f"{out}/mart"}
    if with_csv:
        order = ["ordered_at", "order_id", "sub_order_id"]
        paths["csv"] = write_numbered_csv(mart, f"{out}/order.csv", order, scratch=f"{out}/_csv_parts")
    reports = {
        "promoter_roster": plan.promoter_roster(mart),
        "unmapped_coupons": result.unmapped_coupons,
        "unmapped_places": mart.where(F.col("province_abbr").isNull()).select("province", "city", "district", "order_id"),
        "unmapped_products": mart.where(F.col("product_group").isNull()).select("item_id", "sku_id", "order_id"),
    }
    return paths | publish(reports, f"{out}/reports")


def order_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published order mart: one enriched row per current line per lookup match."""
    out = run_dir(spark, "order-mart")
    publish_mart(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/mart")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart as one sorted UTF-8 CSV with a header and a leading row number, read back."""
    out = run_dir(spark, "order-csv")
    result = build_mart(spark, tables_dir)
    result.mart.write.mode("overwrite").parquet(f"{out}/mart")
    mart = spark.read.parquet(f"{out}/mart")
    path = write_numbered_csv(mart, f"{out}/order.csv", ["ordered_at", "order_id", "sub_order_id"], scratch=f"{out}/_parts")
    text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    first = text.columns[0]
    return text.select(
        F.col(first).cast("bigint").alias("ordinal"), "order_id", "sub_order_id", "ordered_at", "amount_payable",
        "buyer_reviewed", "net_commission", "province", "city",
    )


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the four exception reports and returns each one's row count as read back."""
    out = run_dir(spark, "order-reports")
    paths = publish_mart(spark, tables_dir, out, with_csv=False)
    from tallyline.sinks.tables import read_report

    counts = None
    for name in ("promoter_roster", "unmapped_coupons", "unmapped_places", "unmapped_products"):
        c = read_report(spark, paths[name]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _enriched(
    spark: SparkSession, tables_dir: str, lines: DataFrame | None = None, affiliate: DataFrame | None = None
) -> DataFrame:
    lk = _lookups(spark, tables_dir)
    return cleaning.label_booleans(
        plan.enrich_lines(
            C.current_lines(spark, tables_dir) if lines is None else lines,
            C.affiliate(spark, tables_dir) if affiliate is None else affiliate,
            lk["coupon_lookup"],
            lk["promoter_lookup"],
        )
    )


def promoter_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leader and net deal per promoter among settled lines, as the roster sheet."""
    return plan.promoter_roster(_enriched(spark, tables_dir))


def _published(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Stores a report once, publishes it under its name and returns the stored rows."""
    out = run_dir(spark, name)
    report.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    publish({name: rows}, f"{out}/published")
    return rows


def unmapped_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose coupon has no coupon group, one row per mart row before place joins."""
    lines = _enriched(spark, tables_dir).where(F.col("coupon_group").isNull())
    return _published(spark, "unmapped_coupons", lines.select("order_id", "ordered_at", "discount_detail"))


def unmapped_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows whose corrected place has no province abbreviation."""
    return _published(spark, "unmapped_places", build_mart(spark, tables_dir).unmapped_places)


def unmapped_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows whose item and SKU have no product group."""
    return _published(spark, "unmapped_products", build_mart(spark, tables_dir).unmapped_products)


def join_affiliate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with net affiliate figures (nulls where a line never settled)."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "order_id")
    return plan.join_affiliate(lines, C.affiliate(spark, tables_dir)).select(
        "sub_order_id", "order_id", "promoter", "leader", "settled_at", "net_deal", "net_commission", "net_service_fee"
    )


def join_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon and voucher data copied onto every line of the order."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "order_id")
    return plan.join_coupons(lines, C.lookup_table(spark, tables_dir, "coupon_lookup")).select(
        "sub_order_id", "order_id", *plan.COUPON_COLUMNS
    )


def join_promoters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster attributes attached to lines by exact affiliate nickname."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "order_id")
    aff = plan.join_affiliate(lines, C.affiliate(spark, tables_dir))
    promoters = C.lookup_table(spark, tables_dir, "promoter_lookup")
    return plan.join_promoters(aff, promoters).select("sub_order_id", *promoters.columns)


def override_from_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alias pass over current lines, keyed by province + district."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "province", "city", "district")
    aliases = C.lookup_table(spark, tables_dir, "place_aliases")
    return lookups.override_from_lookup(lines, aliases, concat_key("province", "district"))


def standardize_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected province and city of current lines after the two alias passes."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "province", "city", "district")
    return places.standardize_places(lines, C.lookup_table(spark, tables_dir, "place_aliases"))


def join_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province abbreviation and coordinates by corrected province and city."""
    placed = standardize_places(spark, tables_dir)
    return plan.join_cities(placed, C.lookup_table(spark, tables_dir, "city_lookup")).select(
        "sub_order_id", "province", "city", "province_abbr", "latitude", "longitude"
    )


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product group and bundle size by item and SKU."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "item_id", "sku_id")
    return plan.join_products(lines, C.lookup_table(spark, tables_dir, "product_lookup")).select(
        "sub_order_id", "item_id", "sku_id", "product_group", "bundle_units", "cost_price", "listed_on"
    )


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = C.current_lines(spark, tables_dir)
    df = plan.join_affiliate(lines, C.affiliate(spark, tables_dir))
    df = plan.join_coupons(df, C.lookup_table(spark, tables_dir, "coupon_lookup"))
    return cleaning.presence_flags(df, PRESENCE_FLAGS)


def presence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six yes/no flags from whether key event columns are filled."""
    return _flagged(spark, tables_dir).select("sub_order_id", *[name for name, _ in PRESENCE_FLAGS])


def label_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The presence flags shown as 是 / 否, with quantity untouched."""
    df = _flagged(spark, tables_dir).select("sub_order_id", *[name for name, _ in PRESENCE_FLAGS], "quantity")
    return cleaning.label_booleans(df)


def voucher_once_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher amount kept on one row per order so that line sums count it once."""
    lines = C.current_lines(spark, tables_dir).select("order_id", "sub_order_id", "ordered_at")
    joined = plan.join_coupons(lines, C.lookup_table(spark, tables_dir, "coupon_lookup"))
    return plan.voucher_once_per_order(joined).select("order_id", "sub_order_id", "voucher_type", "voucher_amount")


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows numbered 0..n-1 in published order (ordered_at, order_id, sub_order_id)."""
    mart = build_mart(spark, tables_dir).mart.select("ordered_at", "order_id", "sub_order_id")
    order = [F.col(c).asc_nulls_last() for c in ("ordered_at", "order_id", "sub_order_id")]
    return versions.row_ordinal(mart, order, "ordinal").select("ordinal", "ordered_at", "order_id", "sub_order_id")


def resolve_place_alias_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected places when aliases are followed until none applies.

    The lines' places are stored first, as the steps of the chains read them several times.
    """
    lines = C.stored(C.current_lines(spark, tables_dir).select("sub_order_id", "province", "city", "district"), "line-places")
    resolved = places.resolve_alias_chains(lines, C.lookup_table(spark, tables_dir, "place_aliases"))
    return resolved.select("sub_order_id", "province", "city", "steps")


def suggest_place_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unmapped (province, city), the closest known city of that province by edit
    distance, with the number of unmapped rows it would fix."""
    unmapped = build_mart(spark, tables_dir).unmapped_places.where(
        F.col("province").isNotNull() & F.col("city").isNotNull()
    )
    pairs = unmapped.groupBy("province", "city").agg(F.count(F.lit(1)).alias("lines"))
    cities = (
        C.lookup_table(spark, tables_dir, "city_lookup")
        .where(F.col("province").isNotNull() & F.col("city").isNotNull())
        .select("province", F.col("city").alias("suggested_city"))
        .distinct()
    )
    cand = pairs.join(lookups.bounded_broadcast(cities), on="province", how="inner").withColumn(
        "distance", F.levenshtein("city", "suggested_city").cast("bigint")
    )
    return versions.latest_per_key(
        cand, ["province", "city"], [F.col("distance").asc(), F.col("suggested_city").asc()]
    ).select("province", "city", "suggested_city", "distance", "lines")


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows numbered in ascending (order_id, sub_order_id) text order."""
    from tallyline.plans import ingest

    rows = ingest.export_orders(C.raw_orders(spark, tables_dir), C.EXPORT_ROOT, C.DOWNLOAD_YEAR).rows
    order = [F.col("order_id").asc_nulls_last(), F.col("sub_order_id").asc_nulls_last()]
    return versions.row_ordinal(rows.select("order_id", "sub_order_id"), order, "position").select(
        "position", "order_id", "sub_order_id"
    )


def _export_store(spark: SparkSession, tables_dir: str, out: str) -> tuple[ExportStore, dict[str, DataFrame]]:
    """An empty store below ``out``, and the raw rows of the three export tables."""
    raw = {"orders": C.raw_orders, "settlements": C.raw_settlements, "refunds": C.raw_disputes}
    exports = {name: read(spark, tables_dir) for name, read in raw.items()}
    return ExportStore(spark, f"{out}/exports", C.EXPORT_ROOT, C.DOWNLOAD_YEAR), exports


def _before_october(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: rows.where(file_period() < "10") for name, rows in exports.items()}


def load_new_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every row when the exports were loaded in two runs, file by file.

    The second run is given all files and loads those of October and later.
    """
    store, exports = _export_store(spark, tables_dir, run_dir(spark, "export-loads"))
    store.load(_before_october(exports))
    store.load(exports)
    columns = ["run", "rows_read", "dropped", "rejected", "outranked", "appended"]
    return store.files().select("table_name", "source_dir", "source_file", *columns)


def mart_changes_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the exports of October and later add to the stored mart or change in it."""
    out = run_dir(spark, "mart-loads")
    store, exports = _export_store(spark, tables_dir, out)
    mart = StoredMart(store, f"{out}/mart")
    store.load(_before_october(exports))
    mart.update(_lookups(spark, tables_dir))
    store.load(exports)
    return plan.changed_lines(*mart.update(_lookups(spark, tables_dir)))


def mart_changes_after_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and places that change in the stored mart when missing lookup entries are added.

    The first lookup tables lack the products listed since October 2024, the coupons issued
    since October 2025 and the aliases of new districts (新区).
    """
    out = run_dir(spark, "mart-mappings")
    store, exports = _export_store(spark, tables_dir, out)
    mart = StoredMart(store, f"{out}/mart")
    store.load(exports)
    complete = _lookups(spark, tables_dir)
    missing = {
        "product_lookup": F.col("listed_on") >= "2024-10-01",
        "coupon_lookup": F.col("issued_at") >= "2025-10-01",
        "place_aliases": F.col("provincial_city").endswith("新区"),
    }
    first = {name: table.where(~F.coalesce(missing[name], F.lit(False))) if name in missing else table for name, table in complete.items()}
    mart.update(first)
    return remapped_values(*mart.update(complete))
