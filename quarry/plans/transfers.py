"""Public-transfer reports: cleaning, monthly and yearly totals, rankings and audits.

Input: one row per data line of the monthly transfer files, every field a nullable string
(see :data:`TRANSFER_COLUMNS`). Money is summed exactly as ``decimal(18,2)`` and reported
as a double, so totals do not depend on the order in which partitions are combined.

Every aggregate here groups on a handful of keys (state, municipality, month), so Spark's
partial aggregation shrinks each task's rows to one per key before the shuffle; skewed
municipalities cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_year_month
from quarry.functions.numbers import format_brl, format_grouped, parse_decimal_comma
from quarry.functions.text import normalize_text
from quarry.operators.ordering import sort_by_period, top_k
from quarry.sources.delimited import csv_scan
from quarry.sources.tables import read_table

TABLE = "transfers"

FIELD_COLUMNS = [
    "ano_mes", "uf", "codigo_siafi_municipio", "nome_municipio", "nome_funcao",
    "nome_programa", "nome_acao", "linguagem_cidada", "tipo_transferencia",
    "valor_transferido",
]
TRANSFER_COLUMNS = ["source_file", *FIELD_COLUMNS]

# Header line of the published transfer files, in file order, and the column each names.
HEADER_NAMES = {
    "ANO / MÊS": "ano_mes",
    "UF": "uf",
    "CÓDIGO SIAFI MUNICÍPIO": "codigo_siafi_municipio",
    "NOME MUNICÍPIO": "nome_municipio",
    "NOME FUNÇÃO": "nome_funcao",
    "NOME PROGRAMA": "nome_programa",
    "NOME AÇÃO": "nome_acao",
    "LINGUAGEM CIDADÃ": "linguagem_cidada",
    "TIPO TRANSFERÊNCIA": "tipo_transferencia",
    "VALOR TRANSFERIDO": "valor_transferido",
}
FILE_ENCODING = "ISO-8859-1"
FILE_SEPARATOR = ";"
STATE = "RJ"


# --------------------------------------------------------------------------- sources

def read_transfer_files(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a folder of ``;``-separated ISO-8859-1 transfer files with headers.

    One row per data line; the ten header fields become the transfer columns as strings,
    and ``source_file`` is the name of the file the line came from.
    ``multiline`` reads values with line breaks, at the price of one task per file.
    """
    return csv_scan(spark, path, sep=FILE_SEPARATOR, encoding=FILE_ENCODING,
                    columns=HEADER_NAMES, file_name_col="source_file", multiline=multiline)


# --------------------------------------------------------------------------- cleaning

def _period(ano_mes: Column) -> Column:
    return parse_year_month(ano_mes)


def clean_transfers(raw: DataFrame, space_runs: str = "", thousands: str | None = None) -> DataFrame:
    """Clean every row: normalise the ten text fields and add period, year, month, amount.

    Each field: NULL becomes ``--``, accents are folded, non-printable characters and runs
    of spaces are deleted, then upper case and trim. ``periodo`` is the first day of the
    month of a valid ``yyyyMM``; ``valor`` the amount as ``decimal(18,2)`` (see
    :func:`quarry.functions.numbers.parse_decimal_comma`).
    """
    cleaned = raw.select(
        "source_file", *[normalize_text(F.col(c), space_runs).alias(c) for c in FIELD_COLUMNS])
    periodo = _period(F.col("ano_mes"))
    return cleaned.select(
        "*",
        periodo.alias("periodo"),
        F.year(periodo).alias("ano"),
        F.month(periodo).alias("mes"),
        parse_decimal_comma(F.col("valor_transferido"), thousands).alias("valor"),
    )


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Rows whose cleaned period or cleaned amount is unreadable, raw, with the reason."""
    bad_period = _period(normalize_text(F.col("ano_mes"))).isNull()
    bad_amount = parse_decimal_comma(normalize_text(F.col("valor_transferido"))).isNull()
    reason = (F.when(bad_period & bad_amount, F.lit("period,amount"))
              .when(bad_period, F.lit("period"))
              .when(bad_amount, F.lit("amount")))
    return raw.select(*TRANSFER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_rows(raw: DataFrame) -> DataFrame:
    """The complement of :func:`invalid_rows`: rows with both a period and an amount."""
    return clean_transfers(raw).where(F.col("periodo").isNotNull() & F.col("valor").isNotNull())


# --------------------------------------------------------------------------- aggregates

def _exact_total(amount: str = "valor") -> Column:
    return F.sum(amount)


def monthly_totals_exact(clean: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Per state (and ``extra_keys``), year and month: exact decimal total and row count.

    ``total_exact`` is NULL when the group has no readable amount; ``n_rows`` counts all
    rows, NULL amounts included. Rows without a period form one group per state.
    """
    keys = [F.col("uf").alias("state"), *[F.col(k) for k in (extra_keys or [])],
            F.col("ano").alias("year"), F.col("mes").alias("month")]
    return clean.groupBy(*keys).agg(_exact_total().alias("total_exact"),
                                    F.count(F.lit(1)).alias("n_rows"))


def yearly_summary_exact(monthly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Re-aggregate monthly totals by state and year: total, mean of the monthly totals
    (not of rows), and the number of monthly groups, including those without a total."""
    group = keys or ["state", "year"]
    summary = monthly.groupBy(*group).agg(
        F.sum("total_exact").alias("total_exact"),
        F.count("total_exact").alias("n_totals"),
        F.count(F.lit(1)).alias("n_months"),
    )
    mean = F.try_divide(F.col("total_exact"), F.col("n_totals").cast("decimal(20,0)"))
    return summary.withColumn("mean_exact", mean)


def monthly_totals(raw: DataFrame, thousands: str | None = None) -> DataFrame:
    """Monthly totals for every state: ``state, year, month, total, n_rows``."""
    monthly = monthly_totals_exact(clean_transfers(raw, thousands=thousands))
    return monthly.select("state", "year", "month",
                          F.col("total_exact").cast("double").alias("total"), "n_rows")


def monthly_totals_by_municipality(raw: DataFrame) -> DataFrame:
    """Monthly totals per state and municipality code (names vary, codes do not)."""
    clean = clean_transfers(raw).withColumnRenamed("codigo_siafi_municipio", "municipality_code")
    monthly = monthly_totals_exact(clean, ["municipality_code"])
    return monthly.select("state", "municipality_code", "year", "month",
                          F.col("total_exact").cast("double").alias("total"), "n_rows")


def state_monthly_report(raw: DataFrame, state: str = STATE) -> DataFrame:
    """Monthly money received by one state, ordered by year and month (NULL first).

    The state filter applies to the cleaned code, so raw ``rj`` and `` RJ`` count; Catalyst
    pushes it below the aggregate, so only that state's rows are shuffled.
    """
    monthly = monthly_totals_exact(clean_transfers(raw)).where(F.col("state") == state)
    return sort_by_period(monthly.select(
        "state", "year", "month", F.col("total_exact").cast("double").alias("total"), "n_rows",
        format_grouped(F.col("total_exact")).alias("total_text")))


def yearly_summary(raw: DataFrame) -> DataFrame:
    """Per state and year: total, mean of monthly totals and number of months."""
    yearly = yearly_summary_exact(monthly_totals_exact(clean_transfers(raw)))
    return yearly.select("state", "year", F.col("total_exact").cast("double").alias("total"),
                         F.try_divide(F.col("total_exact").cast("double"), F.col("n_totals")).alias("mean"),
                         "n_months")


def top_state_years(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` state-years that received the most money, in ranking order.

    Sorted by total (NULL last), state and year (NULL first); ``orderBy`` followed by
    ``limit`` plans as a single top-k, so no global sort of the candidates takes place.
    """
    yearly = yearly_summary_exact(monthly_totals_exact(clean_transfers(raw)))
    ranked = top_k(yearly, [F.col("total_exact").desc_nulls_last(), F.col("state").asc(),
                            F.col("year").asc_nulls_first()], k)
    return ranked.select(
        "state", "year", F.col("total_exact").cast("double").alias("total"),
        format_grouped(F.col("mean_exact")).alias("mean_text"), "n_months",
        format_grouped(F.col("total_exact")).alias("total_text"))


def yearly_totals_brl(raw: DataFrame) -> DataFrame:
    """Yearly totals per state, with the total rendered as Brazilian currency text."""
    yearly = yearly_summary_exact(monthly_totals_exact(clean_transfers(raw)))
    return yearly.select("state", "year", F.col("total_exact").cast("double").alias("total"),
                         format_brl(F.col("total_exact")).alias("total_brl"))


def top_municipalities(raw: DataFrame, k: int = 10) -> DataFrame:
    """For each state and year, the ``k`` municipality codes that received the most money.

    The window runs over the already aggregated (state, year, code) totals, whose size is
    bounded by the number of municipalities, never over raw rows.
    """
    clean = clean_transfers(raw)
    yearly = clean.groupBy(F.col("uf").alias("state"), F.col("ano").alias("year"),
                           F.col("codigo_siafi_municipio").alias("municipality_code")).agg(
        F.sum("valor").alias("total_exact"))
    order = Window.partitionBy("state", "year").orderBy(
        F.col("total_exact").desc_nulls_last(), F.col("municipality_code").asc())
    return (yearly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("state", "year", F.col("rank").cast("int").alias("rank"), "municipality_code",
                    F.col("total_exact").cast("double").alias("total")))


def file_audit(raw: DataFrame) -> DataFrame:
    """Per source file: rows read, readable periods and amounts, late rows, readable total.

    A late row's period precedes the file's month, read from the first six characters of
    the file name.
    """
    clean = clean_transfers(raw)
    file_month = parse_year_month(F.substring("source_file", 1, 6))
    late = F.col("periodo") < file_month
    return clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("periodo").alias("n_valid_period"),
        F.count("valor").alias("n_valid_amount"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.sum("valor").cast("double").alias("total"),
    )


def late_corrections(raw: DataFrame) -> DataFrame:
    """Per source file and month before the file's own: the rows that correct it, and what
    they add to the amount already reported."""
    file_month = parse_year_month(F.substring("source_file", 1, 6))
    late = clean_transfers(raw).where(F.col("periodo") < file_month)
    return late.groupBy("source_file", F.col("ano").alias("year"), F.col("mes").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("valor").cast("double").alias("total"))


def function_rollup(raw: DataFrame) -> DataFrame:
    """Totals per year, budget function and programme, with subtotals and a grand total.

    ``level`` names the finest column that a row is grouped by; finer ones are NULL. The
    subtotals are added up from the totals per programme, not from the rows.
    """
    keys = ["year", "function", "programme"]
    finest = clean_transfers(raw).groupBy(
        F.col("ano").alias("year"), F.col("nome_funcao").alias("function"), F.col("nome_programa").alias("programme")).agg(
        F.sum("valor").alias("_total"), F.count(F.lit(1)).alias("_n"))
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "programme", 1, "function", 3, "year", 7, "all")]),
                         F.col("_left_out").cast("int"))
    rolled = finest.rollup(*keys).agg(F.grouping_id().alias("_left_out"), F.sum("_total").cast("double").alias("total"),
                                      F.sum("_n").alias("n_rows"))
    return rolled.select(level.alias("level"), *keys, "total", "n_rows")


def repeat_impact(raw: DataFrame) -> DataFrame:
    """Per state and year: how many rows are further copies of an identical row of the same
    file, the amount they add, and the total without them."""
    copies = raw.groupBy(*TRANSFER_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    clean = copies.select("_extra", normalize_text(F.col("uf")).alias("state"),
                          F.year(_period(normalize_text(F.col("ano_mes")))).alias("year"),
                          parse_decimal_comma(normalize_text(F.col("valor_transferido"))).alias("_amount"))
    extra = F.when(F.col("_extra") > 0, F.col("_amount") * F.col("_extra").cast("decimal(18,0)"))
    return clean.groupBy("state", "year").agg(
        F.sum(F.col("_extra") + 1).alias("n_rows"), F.sum("_extra").alias("n_extra"),
        F.sum(extra).cast("double").alias("extra_total"), F.sum("_amount").cast("double").alias("total_once"))


def municipality_name_variants(raw: DataFrame) -> DataFrame:
    """Per state and municipality code: the distinct cleaned names it is published under.

    Names drift (case, accents, doubled spaces) while codes do not, which is why totals
    are keyed by code; this report shows the drift. ``names`` is sorted; a code has few
    names, so the set per code stays small.
    """
    clean = clean_transfers(raw)
    per_name = clean.groupBy(F.col("uf").alias("state"),
                             F.col("codigo_siafi_municipio").alias("municipality_code"),
                             F.col("nome_municipio").alias("name")).agg(F.count(F.lit(1)).alias("_n"))
    return per_name.groupBy("state", "municipality_code").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("_n").alias("n_rows"))


def row_count(raw: DataFrame) -> DataFrame:
    """The number of raw rows before any cleaning."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows"))


# --------------------------------------------------------------------------- table jobs

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select(*TRANSFER_COLUMNS)


def transfers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer row cleaned, with period, year, month and amount."""
    return clean_transfers(_raw(spark, data_dir))


def transfers_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transfer rows whose period or amount is unreadable, with the reason."""
    return invalid_rows(_raw(spark, data_dir))


def transfers_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of raw transfer rows, before any cleaning."""
    return row_count(_raw(spark, data_dir))


def transfers_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and row count per state, year and month."""
    return monthly_totals(_raw(spark, data_dir))


def transfers_monthly_totals_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per state, reading amounts written with thousands dots."""
    return monthly_totals(_raw(spark, data_dir), thousands=".")


def transfers_monthly_totals_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per state and municipality code."""
    return monthly_totals_by_municipality(_raw(spark, data_dir))


def transfers_rj_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly money received by RJ, with the total as grouped text, in period order."""
    return state_monthly_report(_raw(spark, data_dir), STATE)


def transfers_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: total, mean of monthly totals, number of months."""
    return yearly_summary(_raw(spark, data_dir))


def transfers_top_state_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten state-years that received the most money, in ranking order."""
    return top_state_years(_raw(spark, data_dir))


def transfers_yearly_totals_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per state rendered as R$ currency text."""
    return yearly_totals_brl(_raw(spark, data_dir))


def transfers_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten municipality codes with the most money per state and year."""
    return top_municipalities(_raw(spark, data_dir))


def transfers_municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned names each municipality code is published under."""
    return municipality_name_variants(_raw(spark, data_dir))


def transfers_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that correct earlier months, per file and month."""
    return late_corrections(_raw(spark, data_dir))


def transfers_function_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per year, budget function and programme, with subtotals."""
    return function_rollup(_raw(spark, data_dir))


def transfers_repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated rows add to the yearly totals of each state."""
    return repeat_impact(_raw(spark, data_dir))


def transfers_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, readable periods and amounts, late rows, total."""
    return file_audit(_raw(spark, data_dir))
