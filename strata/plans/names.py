"""Customer name and state reports for data stewards.

Near-duplicate detection uses deletion-neighbourhood blocking: two distinct
strings are one edit apart exactly when one equals the other with one
character deleted, or both give the same string when the character at the
same position is deleted.  Each distinct name form emits itself and its
single-character deletions as join keys, so candidate pairs come from an
equi-join on those keys instead of comparing every pair in a state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import specs
from strata.functions import fold_key, strip_all_white_space
from strata.operators.components import components
from strata.operators.flatten import envelope_records
from strata.plans import layers
from strata.sources.storage import cut_lineage
from strata.sources.tables import read_table


def duplicate_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys (case and white space folded) shared by two or more customers."""
    customers = layers.silver_customers(spark, tables_dir).select(
        "customer_id", fold_key("customer_name").alias("name_key")
    )
    return (
        customers.filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .filter(F.col("customers") >= 2)
    )


def state_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw silver spellings of each state code (upper-cased, white space removed)."""
    customers = layers.silver_customers(spark, tables_dir).filter(F.col("state").isNotNull())
    per_spelling = customers.groupBy(
        F.upper(strip_all_white_space("state")).alias("state_key"), "state"
    ).agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("state_key")
    return per_spelling.withColumn("variants", F.count(F.lit(1)).over(w))


# Forms up to this length are blocked by their single-character deletions
# (L + 1 keys, exact: candidates are the one-edit pairs themselves); longer
# ones by their halves (six keys), see `one_edit_form_pairs`.
SHORT_FORM = 128


def _deletion_keys(form: str) -> Column:
    """Hashes of the form itself (position -1) and of each one-character deletion."""
    return F.expr(
        f"transform(concat(array({form}), transform(sequence(1, char_length({form})), "
        f"i -> concat(substr({form}, 1, i - 1), substr({form}, i + 1)))), v -> xxhash64(v))"
    )


def _half_keys(form: str) -> Column:
    """Hashes of the prefixes and suffixes that any one-edit neighbour shares.

    An edit at or after position floor(L/2) leaves the prefix of that length
    intact; an earlier edit leaves the suffix of length ceil(L/2) intact.  A
    neighbour's length differs by at most one, so each form emits the prefixes
    and suffixes for lengths L-1, L and L+1, tagged with their length.
    """
    n = f"char_length({form})"
    return F.expr(
        "transform(array("
        f"named_struct('k', 'p', 'm', floor(({n} - 1) / 2)), named_struct('k', 'p', 'm', floor({n} / 2)), "
        f"named_struct('k', 'p', 'm', floor(({n} + 1) / 2)), named_struct('k', 's', 'm', ceil(({n} - 1) / 2)), "
        f"named_struct('k', 's', 'm', ceil({n} / 2)), named_struct('k', 's', 'm', ceil(({n} + 1) / 2))), "
        f"h -> xxhash64(h.k, h.m, if(h.k = 'p', substr({form}, 1, h.m), substr({form}, {n} - h.m + 1))))"
    )


def one_edit_form_pairs(forms: DataFrame, block: str, form: str, short_form: int = SHORT_FORM) -> DataFrame:
    """Distinct (block, form_a, form_b) with form_a < form_b one edit apart.

    `forms` holds one row per distinct (block, form).  Short forms emit 64-bit
    hashes of themselves (position -1) and of each single-character deletion
    (its 0-based position); two distinct forms are one edit apart exactly when
    one equals a deletion of the other, or both share the deletion at the same
    position.  Forms longer than `short_form` emit six half keys instead, so
    a form of thousands of characters costs six keys, not thousands (building
    every deletion costs the square of the length).  Forms of length
    `short_form` and `short_form` + 1 emit both kinds, so pairs across the
    boundary still meet.
    Every candidate is confirmed on the text with a banded Levenshtein
    distance, which also removes hash collisions.
    """
    keyed = forms.select(block, form, F.xxhash64(form).alias("_form_id"))
    length = F.char_length(form)
    short = keyed.filter(length <= short_form + 1).select(
        block, "_form_id", F.lit(0).alias("_kind"), F.posexplode(_deletion_keys(form)).alias("_pos", "_key")
    ).withColumn("_pos", F.col("_pos") - 1)
    long_ = keyed.filter(length >= short_form).select(
        block, "_form_id", F.lit(1).alias("_kind"), F.lit(-2).alias("_pos"), F.explode(_half_keys(form)).alias("_key")
    )
    keys = short.unionByName(long_)
    # Spark takes the keys for as small as the forms they come from and would send them all to every task.
    a = keys.alias("a").hint("merge")
    b = keys.alias("b")
    on = [
        F.col(f"a.{block}") == F.col(f"b.{block}"),
        F.col("a._kind") == F.col("b._kind"),
        F.col("a._key") == F.col("b._key"),
    ]
    one_edit = (F.col("a._pos") == -1) != (F.col("b._pos") == -1)
    same_position = (F.col("a._pos") >= 0) & (F.col("a._pos") == F.col("b._pos"))
    halves = F.col("a._kind") == 1
    candidates = (
        a.join(b, on)
        .filter((F.col("a._form_id") < F.col("b._form_id")) & (halves | one_edit | same_position))
        .select(
            F.col(f"a.{block}").alias(block),
            F.col("a._form_id").alias("_id_a"),
            F.col("b._form_id").alias("_id_b"),
        )
        .distinct()
    )
    texts_a = keyed.select(block, F.col("_form_id").alias("_id_a"), F.col(form).alias("_text_a"))
    texts_b = keyed.select(block, F.col("_form_id").alias("_id_b"), F.col(form).alias("_text_b"))
    return (
        candidates.join(texts_a, [block, "_id_a"])
        .join(texts_b, [block, "_id_b"])
        .filter(F.levenshtein("_text_a", "_text_b", 1) == 1)
        .select(
            block,
            F.least("_text_a", "_text_b").alias("form_a"),
            F.greatest("_text_a", "_text_b").alias("form_b"),
        )
        .distinct()
    )


def near_duplicate_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customers in the same state whose name forms are one edit apart."""
    customers = layers.silver_customers(spark, tables_dir).select(
        "customer_id",
        "customer_name",
        fold_key("customer_name").alias("name_form"),
        fold_key("state", upper=True).alias("state_form"),
    ).filter(
        F.col("name_form").isNotNull() & (F.col("name_form") != "") & F.col("state_form").isNotNull()
    )
    forms = customers.select("state_form", "name_form").distinct()
    pairs = one_edit_form_pairs(forms, "state_form", "name_form")
    left = customers.select(
        "state_form",
        F.col("name_form").alias("form_a"),
        F.col("customer_id").alias("id_1"),
        F.col("customer_name").alias("name_1"),
    )
    right = customers.select(
        "state_form",
        F.col("name_form").alias("form_b"),
        F.col("customer_id").alias("id_2"),
        F.col("customer_name").alias("name_2"),
    )
    matched = pairs.join(left, ["state_form", "form_a"]).join(right, ["state_form", "form_b"])
    first_is_a = F.col("id_1") < F.col("id_2")
    return matched.select(
        F.least("id_1", "id_2").alias("customer_id_a"),
        F.greatest("id_1", "id_2").alias("customer_id_b"),
        F.when(first_is_a, F.col("name_1")).otherwise(F.col("name_2")).alias("name_a"),
        F.when(first_is_a, F.col("name_2")).otherwise(F.col("name_1")).alias("name_b"),
        F.col("state_form").alias("state"),
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers (customer_id, customer_name, state) that chains of near names link.

    Two customers are linked if their states are equal and their names equal or
    one character apart, case and white space folded.  Without a state or a
    name a customer is alone.  Returns customer_id, person_id (the smallest
    customer_id of the group) and members (its size).  Customers with the same
    folded name and state enter the links as one.
    """
    folded = cut_lineage(
        customers.select(
            "customer_id", fold_key("customer_name").alias("name_form"), fold_key("state", upper=True).alias("state_form")
        )
    )
    same = ["state_form", "name_form"]
    forms = cut_lineage(
        folded.where("state_form is not null and name_form <> ''").groupBy(same).agg(F.min("customer_id").alias("node"))
    )
    pairs = one_edit_form_pairs(forms, *same)
    for side in ("a", "b"):
        ends = forms.select("state_form", F.col("name_form").alias(f"form_{side}"), F.col("node").alias(side))
        pairs = pairs.join(ends, ["state_form", f"form_{side}"])
    persons = (
        folded.join(forms, same, "left")
        .join(components(pairs.select("a", "b")), "node", "left")
        .select("customer_id", F.coalesce("root", "node", "customer_id").alias("person_id"))
    )
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("members")), "person_id").select(
        "customer_id", "person_id", "members"
    )


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids of both customer feeds that probably belong to one person."""
    in_stores = envelope_records(read_table(spark, tables_dir, "store_customer_drops"), specs.CUSTOMERS)
    records = layers.records(spark, tables_dir, specs.CUSTOMERS).unionByName(in_stores)
    return identity_groups(layers.silver_rows(records, specs.CUSTOMERS))


# Reference SQL (DuckDB dialect) over the drop tables registered as views.
STATE_CODE_VARIANTS_SQL = f"""
WITH sc AS ({layers.SILVER_CUSTOMERS_SQL}),
p AS (SELECT upper(regexp_replace(state, '\\s+', '', 'g')) AS state_key, state, COUNT(*) AS customers
      FROM sc WHERE state IS NOT NULL GROUP BY 1, 2)
SELECT state_key, state, customers, COUNT(*) OVER (PARTITION BY state_key) AS variants FROM p
"""

DUPLICATE_CUSTOMER_NAMES_SQL = f"""
WITH sc AS ({layers.SILVER_CUSTOMERS_SQL}),
k AS (SELECT customer_id, lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))) AS name_key FROM sc)
SELECT name_key, COUNT(*) AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key HAVING COUNT(*) >= 2
"""
