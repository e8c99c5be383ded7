"""Declared schemas of the four portfolio tables and their two history tables.

Every job reads its input through these schemas instead of inferring one from
storage, so a file whose column type has drifted stops the read rather than
silently changing the type of a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

BORROWERS = "borrowers"
CONTRACTS = "contracts"
INVOICES = "invoices"
DEBT_COLLECTION = "debt_collection"

TABLES = (BORROWERS, CONTRACTS, INVOICES, DEBT_COLLECTION)

# Status of each followed-up invoice at each load, and contacts on invoices since paid.
INVOICE_SNAPSHOTS = "invoice_snapshots"
COLLECTION_ARCHIVE = "collection_archive"

MONEY = T.DecimalType(14, 2)

SCHEMAS: dict[str, T.StructType] = {
    BORROWERS: T.StructType(
        [
            T.StructField("id_cliente", T.LongType()),
            T.StructField("nome", T.StringType()),
            T.StructField("segmento", T.StringType()),
            T.StructField("uf", T.StringType()),
            T.StructField("data_cadastro", T.DateType()),
            T.StructField("criado_em", T.TimestampNTZType()),
        ]
    ),
    CONTRACTS: T.StructType(
        [
            T.StructField("id_contrato", T.LongType()),
            T.StructField("id_cliente", T.LongType()),
            T.StructField("data_emissao", T.DateType()),
            T.StructField("valor_total", MONEY),
            T.StructField("parcelas", T.IntegerType()),
            T.StructField("criado_em", T.TimestampNTZType()),
        ]
    ),
    INVOICES: T.StructType(
        [
            T.StructField("id_fatura", T.LongType()),
            T.StructField("id_contrato", T.LongType()),
            T.StructField("num_parcela", T.IntegerType()),
            T.StructField("data_vcto", T.DateType()),
            T.StructField("vlr_parcela", MONEY),
            T.StructField("status", T.StringType()),
            T.StructField("data_pgto", T.DateType()),
            T.StructField("criado_em", T.TimestampNTZType()),
        ]
    ),
    DEBT_COLLECTION: T.StructType(
        [
            T.StructField("id_debt_collection", T.LongType()),
            T.StructField("id_contrato", T.LongType()),
            T.StructField("num_fatura", T.LongType()),
            T.StructField("data_acionamento", T.DateType()),
            T.StructField("forma_acionamento", T.StringType()),
            T.StructField("resultado", T.StringType()),
            T.StructField("cpc", T.IntegerType()),
            T.StructField("criado_em", T.TimestampNTZType()),
        ]
    ),
}

SCHEMAS[COLLECTION_ARCHIVE] = SCHEMAS[DEBT_COLLECTION]
SCHEMAS[INVOICE_SNAPSHOTS] = T.StructType(
    [
        T.StructField("id_fatura", T.LongType()),
        T.StructField("data_carga", T.DateType()),
        T.StructField("data_vcto", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

# Primary key of each table.
KEYS: dict[str, str] = {
    BORROWERS: "id_cliente",
    CONTRACTS: "id_contrato",
    INVOICES: "id_fatura",
    DEBT_COLLECTION: "id_debt_collection",
}

# Columns that may hold null; every other column is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    BORROWERS: ("criado_em",),
    CONTRACTS: ("criado_em",),
    INVOICES: ("data_pgto", "criado_em"),
    DEBT_COLLECTION: ("resultado", "criado_em"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    (CONTRACTS, "id_cliente", BORROWERS, "id_cliente"),
    (INVOICES, "id_contrato", CONTRACTS, "id_contrato"),
    (DEBT_COLLECTION, "id_contrato", CONTRACTS, "id_contrato"),
)

# Declared text sizes, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    BORROWERS: {"nome": 150, "segmento": 50, "uf": 2},
    INVOICES: {"status": 20},
    DEBT_COLLECTION: {"forma_acionamento": 50},
}

# Money columns declared DECIMAL(14,2).
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    CONTRACTS: ("valor_total",),
    INVOICES: ("vlr_parcela",),
}

# Invoice status values the schema allows.
STATUS_PAID = "Paid"
STATUS_OVERDUE = "Overdue"
STATUS_OPEN = "Open"
STATUS_DOMAIN = (STATUS_PAID, STATUS_OVERDUE, STATUS_OPEN)


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


def required(table: str) -> list[str]:
    return [c for c in columns(table) if c not in NULLABLE[table]]
