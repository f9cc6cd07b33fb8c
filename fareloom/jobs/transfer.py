"""Text-format import and export: landed JSON lines, historical dumps and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, xxhash64, zeroifnull

from fareloom.functions.money import to_cents, to_dollars
from fareloom.operators import landing
from fareloom.operators.routes import enrich_routes
from fareloom.scale.sizing import repartition_if_small
from fareloom.sources import spreadsheet
from fareloom.sources.commits import AppendTable, PublishedTableSet, added_after
from fareloom.sources.folders import stage, temporary_folder
from fareloom.sources.schemas import FARES, RESPONSES, STRING, build_schema
from fareloom.sources.store import FareStore
from fareloom.sources.tables import table_path

_REGION_COLUMN_INDEX = FARES.names.index("destination") + 1
EXPORTED_FARES_SCHEMA = build_schema(
    FARES[:_REGION_COLUMN_INDEX],
    build_schema(region=STRING),
    FARES[_REGION_COLUMN_INDEX:],
)


def quarantine_lines(classified_lines: DataFrame, quarantine: AppendTable) -> None:
    """Append lines and their verdicts to a quarantine table, skipping those already present."""
    dedup_key = struct("line_id", xxhash64("landed_at", "payload").alias("content"))
    quarantine.append(quarantine.lacking(classified_lines, dedup_key, "landed_at"))


def validate_landed_lines(lines: DataFrame, output_folder: str) -> dict[str, DataFrame]:
    """Append valid requests to the typed ``responses`` table and all other lines to ``quarantine``.

    Both tables accumulate across calls and skip rows they already hold. A third table, ``verdicts``,
    is overwritten with the result for every line in this call. Returns all three as written.
    """
    spark = lines.sparkSession
    is_valid = col("verdict") == landing.OK
    responses = AppendTable(spark, table_path(output_folder, "responses"), RESPONSES)
    quarantine = FareStore(spark, output_folder).line_quarantine
    with temporary_folder(spark) as folder:
        classified_lines = landing.classify_lines(
            stage(landing.parse_landed_lines(lines), folder)
        )
        valid_responses = classified_lines.filter(is_valid).select("response.*")
        responses.append(
            responses.lacking(valid_responses, col("request_id"), "request_id")
        )
        quarantine_lines(classified_lines.filter(~is_valid), quarantine)
        verdicts = {
            "verdicts": classified_lines.select("line_id", "verdict", "request_id")
        }
        published = PublishedTableSet(spark, output_folder).publish(verdicts)
    append_tables = {"responses": responses, "quarantine": quarantine}
    return published | {
        name: table.read().select(table.schema.names)
        for name, table in append_tables.items()
    }


def _filter_new_ids(df: DataFrame, table: AppendTable) -> DataFrame:
    return table.lacking(df, col("id"), "id")


def import_fare_export(export: DataFrame, store_folder: str) -> DataFrame:
    """Insert a dump's valid rows with new ids into the fares table and quarantine invalid rows.

    Returns the merged table aggregated by date and horizon, with separate counts for newly imported
    and previously stored rows.
    """
    store = FareStore(export.sparkSession, store_folder)
    is_imported = added_after(store.fares.id_ceiling())
    quarantine = store.import_quarantine
    quarantine.add(landing.rejected_export_rows(_filter_new_ids(export, quarantine)))
    with temporary_folder(export.sparkSession) as folder:
        new_fares = landing.scan_fares(_filter_new_ids(export, store.fares))
        store.append_fares(stage(new_fares, folder))
    # A dump may contain fractional cents, which summing whole cents alone would lose.
    price = col("price_total")
    cents = to_cents("price_total")
    sum_price = to_dollars(F.sum(cents)) + F.sum(price - to_dollars(cents))
    return (
        store.fares.read()
        .groupBy("fetch_date", "days_ahead")
        .agg(
            count_if(~is_imported).alias("n_stored"),
            count_if(is_imported).alias("n_imported"),
            count(price).alias("n_prices"),
            zeroifnull(sum_price).alias("sum_price"),
        )
    )


def export_fare_history(fares: DataFrame, routes: DataFrame, output_folder: str) -> str:
    """Overwrite the CSV export of the fare history, with regions, and return its stable path."""
    output = PublishedTableSet(fares.sparkSession, output_folder)
    with output.edition() as staging_folder:
        export_df = enrich_routes(repartition_if_small(fares, "id"), routes).select(
            EXPORTED_FARES_SCHEMA.names
        )
        spreadsheet.write_csv(export_df, staging_folder)
    return output.current_folder()


def read_exported_history(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the current CSV export with its schema applied."""
    current_folder = PublishedTableSet(spark, output_folder).current_folder()
    return spreadsheet.read_csv(spark, current_folder, EXPORTED_FARES_SCHEMA)
