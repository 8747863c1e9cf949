"""Table maintenance as snapshot jobs: ordered updates, soft deletes, inserts of new
keys, and customer deletion with its cascades.

Each job returns the new snapshot (and, where requests can be refused, the refused
rows with a reason) and never writes over the table it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_updates(table: DataFrame, key: str, changes: DataFrame, cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of the rows named by ``changes`` (seq, key, cols...).

    The change with the highest seq per key wins and overwrites every listed column,
    NULL included; changes naming unknown keys are left out (see ``update_rejects``).
    """
    last = (changes.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), "seq").alias("_new"))
            .withColumn("_hit", F.lit(True)))
    joined = table.join(last, key, "left")
    for c in cols:
        joined = joined.withColumn(c, F.when(F.col("_hit"), F.col(f"_new.{c}")).otherwise(F.col(c)))
    return joined.select(*table.columns)


def update_rejects(table: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """Changes whose key is not in the table, with reason 'unknown_id'."""
    return changes.join(table.select(key), key, "left_anti").withColumn("reject_reason", F.lit("unknown_id"))


def soft_delete(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Mark the rows whose key is in ``ids`` 'inactive'; every row is kept."""
    hit = ids.select(F.col(ids.columns[0]).alias(key)).distinct().withColumn("_hit", F.lit(True))
    return (table.join(hit, key, "left")
            .withColumn("status", F.when(F.col("_hit"), F.lit("inactive")).otherwise(F.col("status")))
            .select(*table.columns))


def insert_if_absent(table: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Add the rows (with a ``seq`` giving their order) whose key is new.

    An existing row wins over a new one, and among new rows with one key the first
    by seq wins. NULL keys never match, so such rows are inserted as they are.
    """
    cols = [c for c in table.columns]
    keyed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    firsts = (rows.filter(keyed).groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in cols if c not in key]), "seq").alias("_r"))
              .select(*key, "_r.*"))
    new = firsts.join(table.select(*key), key, "left_anti")
    return table.unionByName(new.select(*cols)).unionByName(rows.filter(~keyed).select(*cols))


# What becomes of the rows that name a deleted customer.
ON_DELETE = {"reviews": "cascade", "points_requests": "cascade", "points_accounts": "cascade", "points_entries": "cascade",
             "email_logs": "set null"}


def delete_customers(customers: DataFrame, ids: DataFrame, bookings: DataFrame,
                     **dependent: DataFrame) -> dict[str, DataFrame]:
    """Delete customers by id.

    A customer who still has bookings is not deleted ('blocked_by_bookings'); ids that match
    no customer are 'unknown'. The rows of the ``dependent`` tables, given by name, go with
    their customer or lose only the reference, as ``ON_DELETE`` says. Returns per-id decisions
    and the new tables.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("customer_id")).distinct()
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    # Bookings are narrowed to the wanted customers first, so few ids are made distinct.
    booked = (bookings.select("customer_id").join(wanted, "customer_id", "left_semi").distinct()
              .withColumn("_booked", F.lit(True)))
    decided = (wanted.join(known, "customer_id", "left").join(booked, "customer_id", "left")
               .select("customer_id", F.when(F.col("_known").isNull(), "unknown")
                       .when(F.col("_booked"), "blocked_by_bookings").otherwise("deleted").alias("decision")))
    gone = decided.filter(F.col("decision") == "deleted").select("customer_id")

    def without(name: str, rows: DataFrame) -> DataFrame:
        if ON_DELETE[name] == "cascade":
            return rows.join(gone, "customer_id", "left_anti").select(*rows.columns)
        kept = rows.join(gone.withColumn("_gone", F.lit(True)), "customer_id", "left")
        return kept.withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*rows.columns)

    return {"decisions": decided, "customers": customers.join(gone, "customer_id", "left_anti")} | {
        name: without(name, rows) for name, rows in dependent.items()}


# Create requests: required fields and the defaults the application fills in.
CREATE_RULES = {
    "services": {"key": "service_id", "required": ["name", "price", "duration"],
                 "defaults": {"description": "", "category": "Gel", "icon": "💅", "status": "active"}},
    "staff": {"key": "staff_id", "required": ["name", "specialty"],
              "defaults": {"emoji": "💅", "phone": "", "email": "", "notes": "", "color": "gold", "status": "active"}},
    "customers": {"key": "customer_id", "required": ["first_name", "phone"], "unique": "phone",
                  "defaults": {"last_name": "", "email": "", "allergies": "", "notes": "", "segment": "new"}},
}


def _falsy(col: str, kind) -> Column:
    """NULL, '' and 0 count as missing, as in the application's request checks."""
    c = F.col(col)
    if kind.typeName() == "string":
        return c.isNull() | (c == "")
    if kind.typeName() in ("integer", "long", "decimal", "double"):
        return c.isNull() | (c == 0)
    return c.isNull()


def append_with_defaults(name: str, table: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
    """Create services, staff or customers from request rows (with ``seq``).

    A request missing a required field is refused; for customers a phone that is
    already stored, or was taken by an earlier request, is refused too. Accepted
    rows get the defaults for empty optional fields and an id of the current
    largest id plus their seq. Returns the decisions and the table with the new rows.
    """
    rule = CREATE_RULES[name]
    key = rule["key"]
    types = {f.name: f.dataType for f in table.schema.fields}
    missing = None
    for col in rule["required"]:
        cond = _falsy(col, types[col])
        missing = cond if missing is None else missing | cond
    checked = rows.withColumn("decision", F.when(missing, F.lit("missing_field")))
    if "unique" in rule:
        u = rule["unique"]
        stored = table.select(u).filter(F.col(u).isNotNull()).distinct().withColumn("_stored", F.lit(True))
        first = (checked.filter(F.col("decision").isNull()).groupBy(u).agg(F.min("seq").alias("_first")))
        checked = (checked.join(stored, u, "left").join(first, u, "left")
                   .withColumn("decision", F.coalesce(
                       "decision", F.when(F.col("_stored") | (F.col("seq") != F.col("_first")), "duplicate"))))
    top = table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    decided = (checked.crossJoin(F.broadcast(top))
               .withColumn("decision", F.coalesce("decision", F.lit("accepted")))
               .withColumn(key, F.when(F.col("decision") == "accepted", F.col("_top") + F.col("seq"))))
    new = decided.filter(F.col("decision") == "accepted")
    for col, default in rule["defaults"].items():
        if col in new.columns:
            new = new.withColumn(col, F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit(default)))
        else:
            new = new.withColumn(col, F.lit(default))
    shaped = new.select(*[F.col(c).cast(types[c]) if c in new.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in table.columns])
    return {"decisions": decided.select("seq", "decision", key), "table": table.unionByName(shaped)}


def set_status(table: DataFrame, key: str, changes: DataFrame, col: str, allowed: list[str],
               stamp: str | None = "updated_at") -> DataFrame:
    """Apply enum-checked patches (seq, ts, key, value) to one status column.

    Patches whose value is not exactly one of ``allowed`` are ignored; the last valid
    patch per key wins and stamps ``stamp`` with its time; unknown keys change nothing.
    """
    valid = changes.filter(F.coalesce(F.col(col).isin(*allowed), F.lit(False)))
    last = valid.groupBy(key).agg(F.max_by(F.struct(F.col(col).alias("v"), F.col("ts").alias("t")), "seq").alias("_p"))
    out = table.join(last, key, "left").withColumn(col, F.coalesce("_p.v", col))
    if stamp is not None:
        out = out.withColumn(stamp, F.coalesce("_p.t", stamp))
    return out.select(*table.columns)
