"""Customer-ticket exports: line audit, record repair, cleaning and typed records.

Input: the raw lines of monthly export files (``file_name, line_no, line``). A record
holds 28 fields separated by ``"``; the free-text description may hold line breaks, which
split a record over several lines. The header line holds ``protocolo``.

Repair works within each file in line order (see :mod:`quarry.operators.repair`); cleaning
folds accents and upper-cases the whole record, splits it on ``"`` and ``;``, keeps digits
of ids and phones, lower-cases the e-mail and fills blanks with ``--``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import MISSING, fill_blank, fold_accents, java_trim, keep_digits
from quarry.operators.records import drop_header_lines, field
from quarry.operators.repair import audit_lines, reassemble, split_fused
from quarry.operators.scans import DEFAULT_CHUNK_ROWS
from quarry.sources.tables import read_table

TABLE = "ticket_export"
HEADER_TOKEN = "protocolo"
WIDTH = 28
REPAIR_SEPARATOR = '"'
# Cleaning treats both the quote and the semicolon as separators.
CLEAN_SEPARATORS = '[";]'
OUTPUT_SEPARATOR = ";"

# Header names of the export, in field order.
FIELD_NAMES = [
    "protocolo", "cpf", "nome", "nome_social", "email", "assunto", "canal", "categoria",
    "subcategoria", "situacao", "abertura", "encerramento", "atendente", "equipe", "cidade", "uf",
    "descricao", "telefone", "telefone2", "prioridade", "sla_horas", "produto", "pedido",
    "origem_uf", "nota", "comentario", "sistema", "codigo_encerramento",
]
DIGIT_FIELDS = (1, 17, 18)
EMAIL_FIELD = 4


# --------------------------------------------------------------------------- cleaning

def split_clean_fields(c: Column) -> Column:
    """Fold accents, upper-case, then split on every ``"`` and ``;`` keeping trailing
    empty fields. Folding comes first because U+037E folds to ``;``."""
    return F.split(F.upper(fold_accents(c)), CLEAN_SEPARATORS, -1)


def with_clean_fields(df: DataFrame, col: str) -> DataFrame:
    """Add ``_fields``, the folded, upper-cased and split record, computed once per row.

    It comes out of a one-element ``explode``, so the optimizer cannot copy the folding
    and splitting into each of the 28 field expressions and the width filter.
    """
    return df.select("*", F.explode(F.array(split_clean_fields(F.col(col)))).alias("_fields"))


def _clean_field(fields: Column, i: int) -> Column:
    f = field(fields, i)
    if i in DIGIT_FIELDS:
        return F.when(F.coalesce(f, F.lit("")) == "", F.lit(MISSING)).otherwise(keep_digits(f))
    if i == EMAIL_FIELD:
        return F.when(F.coalesce(f, F.lit("")) == "", F.lit(MISSING)).otherwise(F.lower(java_trim(f)))
    return fill_blank(f, trim=True)


def clean_values(df: DataFrame, col: str = "line") -> DataFrame:
    """Clean each record of ``col`` into the 28-field ``;`` layout as ``value``.

    Records with fewer than 28 fields after the split are left out (see
    :func:`short_records`); fields past 28 are ignored.
    """
    kept = with_clean_fields(df, col).where(F.size("_fields") >= WIDTH)
    value = F.concat_ws(OUTPUT_SEPARATOR, *[_clean_field(F.col("_fields"), i) for i in range(WIDTH)])
    return kept.select("file_name", "line_no", value.alias("value"))


def short_records(df: DataFrame, col: str = "line") -> DataFrame:
    """Records that split into fewer than 28 fields, raw, with their field count."""
    n = F.size(split_clean_fields(F.col(col)))
    return df.select("*", n.alias("n_fields")).where(F.col("n_fields") < WIDTH)


def typed_values(df: DataFrame, col: str = "value") -> DataFrame:
    """One typed row per record, columns named by the header; empty fields are NULL."""
    split = with_clean_fields(df, col).where(F.size("_fields") >= WIDTH)

    def typed(i: int) -> Column:
        f = field(F.col("_fields"), i)
        if i in DIGIT_FIELDS:
            v = keep_digits(f)
        elif i == EMAIL_FIELD:
            v = F.lower(java_trim(f))
        else:
            v = java_trim(f)
        return F.when(v != "", v).alias(FIELD_NAMES[i])
    return split.select("file_name", "line_no", *[typed(i) for i in range(WIDTH)])


# --------------------------------------------------------------------------- pipelines

def data_lines(lines: DataFrame) -> DataFrame:
    """Lines without the header token (case-sensitive; data lines holding it go too)."""
    return drop_header_lines(lines, HEADER_TOKEN, match="contains")


def line_audit(lines: DataFrame) -> DataFrame:
    """Field count, completeness and header flag of every line."""
    audited = audit_lines(lines, REPAIR_SEPARATOR, WIDTH, HEADER_TOKEN)
    return audited.select("file_name", "line_no", F.col("n_fields").cast("int"), "complete", "is_header")


def repaired_groups(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every group of lines with its value, size and whether it is a record."""
    return reassemble(data_lines(lines), REPAIR_SEPARATOR, WIDTH, chunk_rows)


def repaired_records(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Reassembled records: ``file_name, line_no, n_lines, value``."""
    groups = repaired_groups(lines, chunk_rows)
    return groups.where("is_record").select("file_name", "line_no", "n_lines", "value")


def repair_rejects(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Groups of short lines that do not form a whole record."""
    groups = repaired_groups(lines, chunk_rows)
    return groups.where(~F.col("is_record")).select("file_name", "line_no", "n_lines", "value",
                                                    "n_separators")


def repair_then_clean(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Reassembled records cleaned into the 28-field layout."""
    return clean_values(repaired_records(lines, chunk_rows), col="value")


def counts_by_email(lines: DataFrame) -> DataFrame:
    """Tickets (distinct protocols) and records per cleaned e-mail address."""
    cleaned = repair_then_clean(lines)
    parts = F.split(F.col("value"), OUTPUT_SEPARATOR, -1)
    keyed = cleaned.select(field(parts, EMAIL_FIELD).alias("email"), field(parts, 0).alias("protocolo"))
    per_ticket = (keyed.where(~F.col("email").isin(MISSING, ""))
                  .groupBy("email", "protocolo").agg(F.count(F.lit(1)).alias("_n")))
    return per_ticket.groupBy("email").agg(F.count("protocolo").alias("n_tickets"),
                                           F.sum("_n").alias("n_records"))


def repair_stats(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per export file: data lines, records passed through whole, records reassembled
    from several lines, rejected groups, and records that still split into fewer than 28
    fields when cleaned. A quick health report of each file's line breaks."""
    groups = repaired_groups(lines, chunk_rows)
    n_fields = F.size(split_clean_fields(F.col("value")))
    return groups.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(F.when(F.col("is_record") & (F.col("n_lines") == 1), F.lit(1))).alias("n_whole"),
        F.count(F.when(F.col("is_record") & (F.col("n_lines") > 1), F.lit(1))).alias("n_repaired"),
        F.count(F.when(~F.col("is_record"), F.lit(1))).alias("n_rejected"),
        F.count(F.when(F.col("is_record") & (n_fields < WIDTH), F.lit(1))).alias("n_short"))


def _day(text: Column) -> Column:
    """The date of a text ``dd/MM/yyyy``, or NULL."""
    plain = F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), text)
    return F.try_to_timestamp(plain, F.lit("dd/MM/yyyy")).cast("date")


def opening_time(text: Column) -> Column:
    """The time of a text ``dd/MM/yyyy HH:mm``, read as UTC, or NULL."""
    plain = F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"), text)
    return F.try_to_timestamp(F.concat(plain, F.lit(" +00")), F.lit("dd/MM/yyyy HH:mm x"))


def distinct_tickets(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ticket. Records that share a ``protocolo`` are one ticket, described by the
    latest file and line; records without one are tickets of their own."""
    own = F.when(F.col("protocolo").isNull(), F.monotonically_increasing_id())
    latest = F.max(F.struct("file_name", "line_no", *columns)).alias("_t")
    return records.withColumn("_own", own).groupBy("protocolo", "_own").agg(latest).select("_t.*")


def repeat_contacts(records: DataFrame, within_days: int = 30) -> DataFrame:
    """Per subject: tickets, how many are followed within ``within_days`` by another of the same
    customer on the same subject, their share, and the median days until the next one.

    Tickets of one customer, subject and minute are counted together before they are compared
    with later ones, so many tickets at once cost no more than one.
    """
    opened = distinct_tickets(records, "email", "assunto", "abertura").select(
        "email", F.col("assunto").alias("subject"), F.unix_seconds(opening_time(F.col("abertura"))).alias("_at"))
    times = (opened.where("email IS NOT NULL AND _at IS NOT NULL")
             .groupBy("email", "subject", "_at").agg(F.count(F.lit(1)).alias("_n")))
    later = Window.partitionBy("email", "subject").orderBy("_at").rangeBetween(1, within_days * 86_400)
    waits = times.withColumn("_days", (F.min("_at").over(later) - F.col("_at")) / 86_400)
    repeated = F.sum(F.when(F.col("_days").isNotNull(), F.col("_n")).otherwise(0))
    return waits.groupBy("subject").agg(
        F.sum("_n").alias("n_tickets"), repeated.alias("n_repeated"), (repeated / F.sum("_n")).alias("share"),
        F.percentile("_days", F.lit(0.5), F.when(F.col("_days").isNull(), 0).otherwise(F.col("_n"))).alias("median_days"))


def resolution_by_team(records: DataFrame) -> DataFrame:
    """Per team and opening month: tickets, closed tickets, and the mean and median days from
    opening to closing."""
    tickets = distinct_tickets(records, "equipe", "abertura", "encerramento")
    time = F.col("abertura").rlike(r" ([01][0-9]|2[0-3]):[0-5][0-9]\z")
    opened = F.when(time, _day(F.expr("left(abertura, length(abertura) - 6)")))
    dated = tickets.select(F.col("equipe").alias("team"), opened.alias("_opened"), _day(F.col("encerramento")).alias("_closed"))
    days = F.datediff("_closed", "_opened")
    return dated.groupBy("team", F.trunc("_opened", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_tickets"), F.count("_closed").alias("n_closed"),
        F.avg(days).alias("mean_days"), F.median(days).alias("median_days"))


def fused_split(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Split each file's field stream into records; see :func:`quarry.operators.repair.split_fused`."""
    return split_fused(data_lines(lines), REPAIR_SEPARATOR, WIDTH, chunk_rows)


# --------------------------------------------------------------------------- table jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select("file_name", "line_no", "line")


def ticket_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count, completeness and header flag of every ticket export line."""
    return line_audit(_lines(spark, data_dir))


def ticket_export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket export lines cleaned into the 28-field ';' layout, without repair."""
    return clean_values(data_lines(_lines(spark, data_dir)))


def ticket_export_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket records reassembled from broken lines, uncleaned."""
    return repaired_records(_lines(spark, data_dir))


def ticket_repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ticket lines that do not form a whole record."""
    return repair_rejects(_lines(spark, data_dir))


def ticket_repair_then_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassembled ticket records cleaned into the 28-field ';' layout."""
    return repair_then_clean(_lines(spark, data_dir))


def ticket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, cleaned row per reassembled ticket record."""
    return typed_values(repaired_records(_lines(spark, data_dir)))


def ticket_counts_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and records per cleaned customer e-mail."""
    return counts_by_email(_lines(spark, data_dir))


def ticket_repair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket file: lines, whole, repaired and rejected records."""
    return repair_stats(_lines(spark, data_dir))


def ticket_resolution_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long tickets take, per team and opening month."""
    return resolution_by_team(ticket_records(spark, data_dir))


def ticket_repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers come back with the same subject within 30 days."""
    return repeat_contacts(ticket_records(spark, data_dir))


def ticket_fused_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cut from each file's field stream at every 27th separator."""
    return fused_split(_lines(spark, data_dir))
