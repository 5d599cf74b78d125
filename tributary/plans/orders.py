"""Vehicle orders from a database change feed.

Changes of the ORDERS table are unwrapped into an orders stream, then
aggregated per make and time window (labelled in a chosen zone), filtered to
high-value orders, localized, summarized per month, written as search
documents and turned into a purchase graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.money import cents, exact_avg, exact_sum
from tributary.functions.text import upper_case
from tributary.functions.time import format_in_zone, parse_date_multi
from tributary.operators.aggregates import conditional_share, shares_of_total
from tributary.operators.relational import recode
from tributary.sources.cdc import current_state, rename_topic, unwrap
from tributary.sources.records import collapse_copies
from tributary.tables import read_table

ORDER_FIELDS = ["id", "customer_id", "order_total_usd", "make", "model", "delivery_city", "delivery_company",
                "delivery_address", "CREATE_TS", "UPDATE_TS"]
ORDERS_TABLE = "ORDERS"
# Topic naming of the capture: the source topic is '<database>.<table>' and a
# prefix is added once in front.
SOURCE_DATABASE = "demo"
TOPIC_PREFIX = "mysql-debezium-"
HIGH_VALUE_THRESHOLD = 100000
# Maker names of the localized schema; other makes pass through unchanged.
LOCALIZED_MAKERS = {"GMC": "General Motors", "Ford": "Ford Motor Company"}
# Makers whose monthly share is reported, by localized name.
MONTHLY_SHARE_MAKERS = {"percentual_toyota": "Toyota", "percentual_honda": "Honda",
                        "percentual_ford": "Ford Motor Company"}
TIME_OF_DAY = "HH:mm:ss"
DATE_TIME = "yyyy-MM-dd'T'HH:mm:ss"


def order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_changes")


def order_events(changes: DataFrame) -> DataFrame:
    """Creates, snapshot reads and updates of ORDERS as flat rows, one per change address.

    Order rows are short, so copies are collapsed by hashing whole rows.
    """
    flat = unwrap(changes.select("source_table", "op", "after", "partition", "offset", "timestamp"),
                  [ORDERS_TABLE], address=())
    return collapse_copies(flat.drop("source_table", "op"))


def events(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Order events, one per change address; with ``columns``, only the address and those columns."""
    if columns is None:
        return order_events(order_changes(spark, source_dir))
    changes = order_changes(spark, source_dir).select("source_table", "op", "after", "partition", "offset",
                                                      "timestamp")
    flat = unwrap(changes, [ORDERS_TABLE], address=())
    return collapse_copies(flat.select("partition", "offset", *[c for c in columns if c not in ("partition", "offset")]))


def orders_topic(source_table: Column) -> Column:
    """The orders topic a change lands in: prefix + database + '.' + table."""
    return rename_topic(F.concat(F.lit(f"{SOURCE_DATABASE}."), source_table), "(.*)", f"{TOPIC_PREFIX}$1")


def order_cdc_unwrap(spark: SparkSession, source_dir: str, keep_deletes: bool = False) -> DataFrame:
    """The orders stream from captured changes: allow-listed table, deletes dropped, new row image.

    With ``keep_deletes`` a delete is kept with its old row image and an
    ``op`` column tells changes apart.
    """
    changes = order_changes(spark, source_dir)
    columns = ["source_table", "op", "after", "partition", "offset", "timestamp"] + (["before"] if keep_deletes else [])
    flat = unwrap(changes.select(*columns), [ORDERS_TABLE], keep_deletes=keep_deletes, address=())
    extra = [F.col("op")] if keep_deletes else []
    return collapse_copies(flat.select(*ORDER_FIELDS, "partition", "offset", "timestamp",
                                       orders_topic(F.col("source_table")).alias("topic"), *extra))


def order_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current orders table: last change per order wins, deleted orders removed."""
    changes = order_changes(spark, source_dir).where(F.col("source_table") == F.lit(ORDERS_TABLE))
    return current_state(changes.select("order_id", "op", "after", "offset"), "order_id", ORDER_FIELDS)


def orders_for_make_of(orders: DataFrame, make: str) -> DataFrame:
    return orders.where(F.col("make") == F.lit(make)).select(
        "id", "make", "model", F.col("CREATE_TS").alias("create_ts"), "offset")


def orders_for_make(spark: SparkSession, source_dir: str, make: str = "Ford") -> DataFrame:
    """Id, make, model and creation text of every order event of one make."""
    return orders_for_make_of(events(spark, source_dir, ["id", "make", "model", "CREATE_TS"]), make)


def totals_by_make(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("make").isNotNull()).groupBy("make").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(cents("order_total_usd", 13)).alias("total_value_usd"))


def order_totals_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order events and their totals in exact cents per make."""
    return totals_by_make(events(spark, source_dir, ["make", "order_total_usd"]))


def windowed_by_make(orders: DataFrame, size: str, exact_cents: bool = False) -> DataFrame:
    """Count and total per make and epoch-aligned window of record time."""
    total = F.sum(cents("order_total_usd", 13)) if exact_cents else exact_sum("order_total_usd")
    agg = orders.where(F.col("make").isNotNull()).groupBy(F.window("timestamp", size).alias("w"), "make").agg(
        F.count(F.lit(1)).alias("order_count"), total.alias("total_value_usd"))
    return agg.select(F.col("w.start").alias("window_start"), "make", "order_count", "total_value_usd")


def make_windows_5min(orders: DataFrame, make: str = "Ford", zone: str = "Europe/Brussels") -> DataFrame:
    agg = windowed_by_make(orders.where(F.col("make") == F.lit(make)), "5 minutes", exact_cents=True)
    return agg.select("window_start", format_in_zone("window_start", TIME_OF_DAY, zone).alias("window_start_ts"),
                      "make", "order_count", "total_value_usd")


def make_orders_5min(spark: SparkSession, source_dir: str, make: str = "Ford") -> DataFrame:
    """One make's order count and exact total per 5-minute window, labelled in Brussels time."""
    return make_windows_5min(events(spark, source_dir, ["make", "order_total_usd", "timestamp"]), make)


def labelled_windows(orders: DataFrame, size: str, zone: str) -> DataFrame:
    agg = windowed_by_make(orders, size)
    return agg.select(format_in_zone("window_start", DATE_TIME, zone).alias("window_start_ts"), "make",
                      "order_count", "total_value_usd")


def orders_by_hour(spark: SparkSession, source_dir: str, zone: str = "GMT") -> DataFrame:
    """Order count and total per make and hour, labelled in the zone; the table's final state.

    Runs the maintained table as a stream in update mode and reduces its
    changelog to the current row per key (see ``tributary.streaming.orders``).
    """
    from tributary.streaming.orders import run_orders_by_hour

    return run_orders_by_hour(spark, source_dir, zone)


def orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and total per make and UTC day."""
    return labelled_windows(events(spark, source_dir, ["make", "order_total_usd", "timestamp"]), "24 hours", "GMT")


def high_value(orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Orders strictly above the threshold, with upper-case city and company and the total as value."""
    return orders.where(F.col("order_total_usd") > F.lit(threshold)).select(
        *ORDER_FIELDS, upper_case("delivery_city").alias("city"), upper_case("delivery_company").alias("company"),
        F.col("order_total_usd").alias("value"), *[c for c in ("offset", "partition", "timestamp")
                                                   if c in orders.columns])


def high_value_orders(spark: SparkSession, source_dir: str, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The derived stream of order events above 100,000 dollars."""
    out = high_value(events(spark, source_dir), threshold)
    return out.select(*ORDER_FIELDS, "city", "company", "value", "offset")


def high_value_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total per make and UTC day over orders above 100,000 dollars."""
    narrow = events(spark, source_dir, ["make", "order_total_usd", "timestamp"])
    return labelled_windows(narrow.where(F.col("order_total_usd") > F.lit(HIGH_VALUE_THRESHOLD)), "24 hours", "GMT")


def high_value_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total per make and hour over orders above 100,000 dollars, labelled in London time."""
    narrow = events(spark, source_dir, ["make", "order_total_usd", "timestamp"])
    return labelled_windows(narrow.where(F.col("order_total_usd") > F.lit(HIGH_VALUE_THRESHOLD)), "1 hour",
                            "Europe/London")


def average_by(orders: DataFrame, key: str, value: str) -> DataFrame:
    return orders.where(F.col(key).isNotNull()).groupBy(key).agg(exact_avg(value).alias("usd_rate"))


def average_value_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order value per make over all order events."""
    return average_by(events(spark, source_dir, ["make", "order_total_usd"]), "make", "order_total_usd")


def localized(orders: DataFrame) -> DataFrame:
    """Order events in the localized schema, with the creation date parsed from its text."""
    return orders.select(
        "id", recode("make", LOCALIZED_MAKERS).alias("fabricante"), F.col("customer_id").alias("cliente_id"),
        F.col("order_total_usd").alias("valor_total_usd"), F.col("model").alias("modelo"),
        F.col("delivery_city").alias("ciudad_entrega"), F.col("delivery_company").alias("empresa_entrega"),
        F.col("CREATE_TS").alias("fecha_creacion"), F.col("UPDATE_TS").alias("fecha_actualizacion"),
        parse_date_multi("CREATE_TS").alias("date"), "offset")


def orders_localized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order events in the localized schema with maker names mapped and the creation date parsed."""
    return localized(events(spark, source_dir))


def monthly(localized_orders: DataFrame) -> DataFrame:
    """Monthly counts, sums, means, shares of the whole and maker fractions."""
    dated = localized_orders.where(F.col("date").isNotNull())
    agg = dated.groupBy(F.date_format("date", "yyyy-MM").alias("id")).agg(
        F.count(F.lit(1)).alias("total_orders"), exact_sum("valor_total_usd").alias("total_usd"),
        (exact_avg("valor_total_usd") * F.lit(100.0)).alias("avg_usd_x100"),
        *[conditional_share(F.col("fabricante") == F.lit(name)).alias(col)
          for col, name in MONTHLY_SHARE_MAKERS.items()])
    agg = shares_of_total(agg, {"total_orders_percent": "total_orders", "total_usd_percent": "total_usd"})
    return agg.select("id", "total_orders", "total_usd", "avg_usd_x100", "total_orders_percent",
                      "total_usd_percent", *MONTHLY_SHARE_MAKERS)


def orders_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order figures: counts, sums, means, shares of the whole and maker fractions."""
    return monthly(localized(events(spark, source_dir)))


def average_value_by_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order value per localized manufacturer name."""
    return average_by(localized(events(spark, source_dir)), "fabricante", "valor_total_usd")


def row_mean(cols: Sequence[str]) -> Column:
    """Mean across columns of one row, as a double; null when any of them is null."""
    total = None
    for c in cols:
        x = F.col(c).cast("double")
        total = x if total is None else total + x
    return total / F.lit(float(len(cols)))


def order_row_average(spark: SparkSession, source_dir: str, cols: Sequence[str] = ("order_total_usd",)) -> DataFrame:
    """Each order event with the mean across the chosen numeric columns."""
    return events(spark, source_dir).select(*ORDER_FIELDS, "offset", row_mean(list(cols)).alias("row_mean"))


def documents(orders: DataFrame, source_table: str = ORDERS_TABLE) -> DataFrame:
    """One search document per order record; the id is topic + partition + offset."""
    topic = f"{TOPIC_PREFIX}{SOURCE_DATABASE}.{source_table}"
    return orders.select(
        F.lit(topic.lower()).alias("index"),
        F.concat_ws("+", F.lit(topic), F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "doc_id"),
        F.to_json(F.struct(*ORDER_FIELDS), {"ignoreNullFields": "true"}).alias("doc"))


def order_documents_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """One search document per order record, identified by its topic, partition and offset."""
    return documents(events(spark, source_dir))


def _customer_parts() -> list[Column]:
    return [F.col("customer_id"), F.col("delivery_address"), F.col("delivery_city"), F.col("delivery_company")]


def graph_vertices(orders: DataFrame) -> DataFrame:
    """Distinct City, Customer and Vehicle nodes; a node with a null identity part is left out."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")

    def node(label, city, cid, address, company, make, model, parts):
        ok = F.lit(True)
        for p in parts:
            ok = ok & p.isNotNull()
        return F.struct(F.lit(label).alias("label"), city.alias("city"), cid.alias("customer_id"),
                        address.alias("address"), company.alias("company"), make.alias("make"),
                        model.alias("model"), ok.alias("ok"))

    c = F.col
    nodes = F.array(
        node("City", c("delivery_city"), null_l, null_s, null_s, null_s, null_s, [c("delivery_city")]),
        node("Customer", c("delivery_city"), c("customer_id"), c("delivery_address"), c("delivery_company"),
             null_s, null_s, _customer_parts()),
        node("Vehicle", null_s, null_l, null_s, null_s, c("make"), c("model"), [c("make"), c("model")]))
    exploded = orders.select(F.inline(nodes)).where(F.col("ok")).drop("ok").distinct()
    identity = F.to_json(F.struct("label", "city", "customer_id", "address", "company", "make", "model"))
    return exploded.withColumn("vertex_id", F.sha2(identity, 256))


def rejected_vertices(orders: DataFrame) -> DataFrame:
    """Order events that propose at least one node with a null identity part."""
    c = F.col
    bad = c("delivery_city").isNull() | c("make").isNull() | c("model").isNull()
    for p in _customer_parts():
        bad = bad | p.isNull()
    return orders.where(bad)


def order_graph_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct city, customer and vehicle nodes of the purchase graph."""
    return graph_vertices(events(spark, source_dir).select(*ORDER_FIELDS))


def graph_edges(orders: DataFrame) -> DataFrame:
    """Distinct LIVES_IN (customer to city) and BOUGHT (customer to vehicle) edges."""
    c = F.col
    customer_ok = F.lit(True)
    for p in _customer_parts():
        customer_ok = customer_ok & p.isNotNull()
    vehicle_ok = c("make").isNotNull() & c("model").isNotNull()
    null_s, null_l, null_d = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("double")

    def edge(kind, make, model, oid, total, ok):
        return F.struct(F.lit(kind).alias("edge_type"), c("customer_id").alias("customer_id"),
                        c("delivery_address").alias("address"), c("delivery_city").alias("city"),
                        c("delivery_company").alias("company"), make.alias("make"), model.alias("model"),
                        oid.alias("order_id"), total.alias("order_total_usd"), ok.alias("ok"))

    edges = F.array(edge("LIVES_IN", null_s, null_s, null_l, null_d, customer_ok),
                    edge("BOUGHT", c("make"), c("model"), c("id"), c("order_total_usd"), customer_ok & vehicle_ok))
    return orders.select(F.inline(edges)).where(F.col("ok")).drop("ok").distinct()


def order_graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer-to-city and customer-to-vehicle edges of the purchase graph."""
    return graph_edges(events(spark, source_dir).select(*ORDER_FIELDS))


def hourly_for_make(orders: DataFrame, make: str, zone: str = "Europe/Brussels") -> DataFrame:
    """A make's rows of the hourly table, labelled by time of day in the zone (the key filter runs first)."""
    agg = windowed_by_make(orders.where(F.col("make") == F.lit(make)), "1 hour")
    return agg.select("window_start", format_in_zone("window_start", TIME_OF_DAY, zone).alias("ts"), "make",
                      "order_count", "total_value_usd")


def orders_by_hour_lookup(spark: SparkSession, source_dir: str, make: str = "Ford") -> DataFrame:
    """One-off lookup of one make's current rows of the hourly orders table."""
    return hourly_for_make(events(spark, source_dir, ["make", "order_total_usd", "timestamp"]), make)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every order with the time it was replaced, deletes kept and marked."""
    from tributary.streaming.history import run_order_history

    return run_order_history(spark, source_dir)


def orders_by_hour_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windows, orders and value per make in the stored hourly table, after its superseded rows were folded away."""
    from tributary.streaming.orders import run_orders_by_hour_compact

    return run_orders_by_hour_compact(spark, source_dir).groupBy("make").agg(
        F.count("*").alias("windows"), F.sum("order_count").alias("order_count"), exact_sum("total_value_usd").alias("total_value_usd"))


def orders_by_hour_push(spark: SparkSession, source_dir: str, make: str = "Ford") -> DataFrame:
    """The changes to one make's rows of the hourly table, in the order they were emitted."""
    from tributary.streaming.orders import run_orders_by_hour_push

    return run_orders_by_hour_push(spark, source_dir, make)


def hourly_documents(orders: DataFrame) -> DataFrame:
    """One document per make and hour of the hourly table; the table key is the document id."""
    agg = windowed_by_make(orders, "1 hour")
    doc = F.to_json(F.struct(format_in_zone("window_start", DATE_TIME, "GMT").alias("WINDOW_START_TS"),
                             F.col("make").alias("MAKE"), F.col("order_count").alias("ORDER_COUNT"),
                             F.col("total_value_usd").alias("TOTAL_VALUE_USD")))
    doc_id = F.to_json(F.struct(F.col("make"), F.date_format("window_start", DATE_TIME).alias("start")))
    return agg.select("make", "window_start", doc_id.alias("doc_id"), doc.alias("doc"))


def orders_by_hour_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per make and hour of the hourly table, keyed by the table key."""
    return hourly_documents(events(spark, source_dir, ["make", "order_total_usd", "timestamp"]))


def store_order_documents(spark: SparkSession, source_dir: str, path: str) -> None:
    """Append the order documents under their index; readers keep the newest version of each id."""
    from tributary.sinks.files import write_documents

    write_documents(order_documents_append(spark, source_dir), path)
