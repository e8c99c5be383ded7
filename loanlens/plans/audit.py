"""Whole-portfolio audit with quarantine, and cascading deletes.

The audit flags every row against every rule of its table in one pass per
table, saves the flagged rows once, and derives three outputs from that saved
copy: violation counts, a quarantine table of offending rows (tagged with
table and rule) and clean tables without them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.operators.quality import bound_violations, null_columns, orphans
from loanlens.sources.storage import saved

PRIMARY_KEY = "chave_primaria"
NOT_NULL = "nao_nulo"
FOREIGN_KEY = "chave_estrangeira"
STATUS_DOMAIN = "dominio_status"
BOUNDS = "limites"

RULES_BY_TABLE: dict[str, tuple[str, ...]] = {
    S.BORROWERS: (PRIMARY_KEY, NOT_NULL, BOUNDS),
    S.CONTRACTS: (PRIMARY_KEY, NOT_NULL, FOREIGN_KEY, BOUNDS),
    S.INVOICES: (PRIMARY_KEY, NOT_NULL, FOREIGN_KEY, STATUS_DOMAIN, BOUNDS),
    S.DEBT_COLLECTION: (PRIMARY_KEY, NOT_NULL, FOREIGN_KEY, BOUNDS),
}


def _flag(rule: str) -> str:
    return f"_viola_{rule}"


def _any(tests: list[Column]) -> Column:
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out


def flag_violations(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """``table``'s rows with one boolean column per rule of the table.

    A row breaks the key rule when its key is null or held by another row
    too. Such keys, and references without a parent, are found first and saved:
    they are few, so the rows themselves need not be sorted or gathered by key.
    """
    df = tables[table]
    key = S.KEYS[table]
    dup = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col(key).alias("_dup_key"))
    )
    dup = saved(dup, "repeated_keys")
    flagged = df.join(dup, df[key] == dup["_dup_key"], "left")
    flags = {
        PRIMARY_KEY: F.col(key).isNull() | F.col("_dup_key").isNotNull(),
        NOT_NULL: F.size(null_columns(table)) > 0,
        BOUNDS: _any([broken for _, broken in bound_violations(table)]),
    }
    if table == S.INVOICES:
        flags[STATUS_DOMAIN] = ~F.coalesce(F.col("status").isin(*S.STATUS_DOMAIN), F.lit(False))
    for child, column, parent, parent_key in S.FOREIGN_KEYS:
        if child == table:
            named = df.where(F.col(column).isNotNull()).select(column).distinct()
            unknown = saved(orphans(named, column, tables[parent], parent_key).toDF("_unknown_key"), "unknown_keys")
            flagged = flagged.join(unknown, flagged[column] == unknown["_unknown_key"], "left")
            flags[FOREIGN_KEY] = F.col(column).isNull() | F.col("_unknown_key").isNotNull()
    cols = [F.col(c) for c in S.columns(table)]
    return flagged.select(*cols, *[F.coalesce(flags[r], F.lit(False)).alias(_flag(r)) for r in RULES_BY_TABLE[table]])


def violation_counts(flagged: DataFrame, table: str) -> DataFrame:
    """(tabela, regra, linhas) for every rule of ``table``, zero counts included."""
    rules = RULES_BY_TABLE[table]
    sums = flagged.agg(*[F.count(F.when(F.col(_flag(r)), F.lit(1))).alias(r) for r in rules])
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return sums.select(
        F.lit(table).alias("tabela"), F.expr(f"stack({len(rules)}, {pairs}) as (regra, linhas)")
    )


def quarantined(flagged: DataFrame, table: str) -> DataFrame:
    """Offending rows as (tabela, regra, linha) with the row as JSON, once per broken rule."""
    row = F.to_json(F.struct(*[F.col(c) for c in S.columns(table)]))
    out = None
    for rule in RULES_BY_TABLE[table]:
        part = flagged.where(F.col(_flag(rule))).select(
            F.lit(table).alias("tabela"), F.lit(rule).alias("regra"), row.alias("linha")
        )
        out = part if out is None else out.unionByName(part)
    return out


def clean(flagged: DataFrame, table: str) -> DataFrame:
    """Rows that break no rule, in the declared columns and types."""
    broken = _any([F.col(_flag(r)) for r in RULES_BY_TABLE[table]])
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.SCHEMAS[table]]
    return flagged.where(~broken).select(*declared)


def audit_portfolio(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Audits the four tables and writes quarantine and clean tables below ``output``.

    Writes ``<output>/flagged/<table>`` (the saved flagged rows),
    ``<output>/quarantine`` and ``<output>/clean/<table>.parquet``, and returns
    the violation counts per table and rule.
    """
    counts = None
    quarantine = None
    for table in S.TABLES:
        staged_path = f"{output}/flagged/{table}"
        flag_violations(tables, table).write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        clean(staged, table).write.mode("errorifexists").parquet(f"{output}/clean/{table}.parquet")
        part_q = quarantined(staged, table)
        quarantine = part_q if quarantine is None else quarantine.unionByName(part_q)
        part_c = violation_counts(staged, table)
        counts = part_c if counts is None else counts.unionByName(part_c)
    quarantine.write.mode("errorifexists").parquet(f"{output}/quarantine")
    return counts


def cascade_delete(
    tables: Mapping[str, DataFrame],
    client_ids: DataFrame | None = None,
    contract_ids: DataFrame | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Removes clients (or contracts) with all their contracts, invoices and contacts.

    ``client_ids`` has a column ``id_cliente``; ``contract_ids`` a column
    ``id_contrato``; give one. Returns the kept tables and one row per table
    with ``removidas``, the rows removed, repeats counted. Rows that merely
    point at nothing stay. The id sets are joined, never collected.
    """
    if (client_ids is None) == (contract_ids is None):
        raise ValueError("give either client_ids or contract_ids")
    borrowers, contracts = tables[S.BORROWERS], tables[S.CONTRACTS]
    if client_ids is not None:
        ids = client_ids.select("id_cliente").distinct()
        gone_borrowers = borrowers.join(ids, "id_cliente", "left_semi")
        kept_borrowers = borrowers.join(ids, "id_cliente", "left_anti")
        gone_contracts = contracts.join(ids, "id_cliente", "left_semi")
        kept_contracts = contracts.join(ids, "id_cliente", "left_anti")
    else:
        ids = contract_ids.select("id_contrato").distinct()
        gone_borrowers = borrowers.limit(0)
        kept_borrowers = borrowers
        gone_contracts = contracts.join(ids, "id_contrato", "left_semi")
        kept_contracts = contracts.join(ids, "id_contrato", "left_anti")
    removed_keys = gone_contracts.select("id_contrato").distinct()
    kept = {S.BORROWERS: kept_borrowers, S.CONTRACTS: kept_contracts}
    gone = {S.BORROWERS: gone_borrowers, S.CONTRACTS: gone_contracts}
    for child in (S.INVOICES, S.DEBT_COLLECTION):
        kept[child] = tables[child].join(removed_keys, "id_contrato", "left_anti")
        gone[child] = tables[child].join(removed_keys, "id_contrato", "left_semi")
    counts = None
    for table in S.TABLES:
        part = gone[table].agg(F.count(F.lit(1)).alias("removidas")).select(
            F.lit(table).alias("tabela"), "removidas"
        )
        counts = part if counts is None else counts.unionByName(part)
    return kept, counts
