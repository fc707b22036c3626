"""Export jobs for paid shipments."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.jobs import inputs
from leadloom.plans.shipments import tracing
from leadloom.sinks.exports import (
    Export,
    export_table,
    publish_tables,
    run_stamp,
    write_tables,
)
from leadloom.sources.tables import Sources

log = logging.getLogger(__name__)


def export_campaign(
    sources: Sources,
    family: str,
    campaign_name: str,
    output_dir: str,
    run_time: datetime,
    file_format: str = "parquet",
) -> Export:
    """Write one campaign's paid shipments, if any, to `<output_dir>/Data_Campaign_<stamp>`."""
    sources = sources.needing(inputs.SHIPMENT_EXTRACT)
    campaign_ids = tracing.find_campaign_ids(sources.campaigns, family, campaign_name)
    sources = tracing.filter_sources_by_campaigns(sources, campaign_ids)
    tables = (sources.shipments, sources.campaigns, sources.deals, sources.leads)
    extract_df = tracing.build_campaign_extract(*tables, family, campaign_name)
    if extract_df.isEmpty():
        log.warning(
            "%s in %s has no paid shipments; nothing was written", campaign_name, family
        )
        return Export(None, 0, extract_df.schema, file_format)
    export = export_table(
        extract_df, output_dir, "Data_Campaign", run_time, file_format
    )
    log.info("Wrote %d shipment rows to %s", export.row_count, export.path)
    return export


def export_all_campaigns(
    sources: Sources, output_dir: str, run_time: datetime
) -> DataFrame:
    """Write every campaign's extract in one pass and return a per-campaign summary.

    Under `<output_dir>/campaign_extracts_<stamp>`, each non-empty (family, campaign name) pair gets
    a partition `extracts/folder=<name>`. The `index` table maps campaigns to partitions.
    """
    sources = sources.needing(inputs.SHIPMENT_EXTRACT)
    key_cols = ["level2", "campaign_name"]
    campaigns = sources.campaigns.dropna(subset=key_cols).withColumn(
        "folder", _safe_folder_name(*key_cols)
    )
    index = campaigns.select(*key_cols, "folder").distinct()
    df = tracing.build_campaign_extracts(
        sources.shipments,
        campaigns.select("campaign_id", "folder"),
        sources.deals,
        sources.leads,
    )

    def write(path: str) -> dict[str, Export]:
        df.hint("rebalance", "folder").write.partitionBy("folder").parquet(
            f"{path}/extracts"
        )
        row_count = (
            sources.spark.read.schema(df.schema).parquet(f"{path}/extracts").count()
        )
        extracts = Export(f"{path}/extracts", row_count, df.schema)
        return write_tables({"index": index}, path) | {"extracts": extracts}

    name = f"campaign_extracts_{run_stamp(run_time)}"
    extracts = publish_tables(sources.spark, output_dir, name, write)["extracts"]
    log.info("Wrote the campaigns' extracts to %s", extracts.path)

    exported_df = extracts.read(sources.spark)
    counts = exported_df.groupBy("folder").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT phone) AS phones"),
        F.expr("max(current_order_date) AS last_order_date"),
    )
    return index.join(counts, "folder", "left").selectExpr(
        *key_cols,
        "row_count IS NOT NULL AS written",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(phones, 0) AS phones",
        "last_order_date",
    )


def export_attribution(
    sources: Sources, output_dir: str, run_time: datetime, file_format: str = "parquet"
) -> Export:
    """Write all paid shipments with attribution to `<output_dir>/shipment_attribution_<stamp>`."""
    sources.check(inputs.SHIPMENT_EXTRACT, inputs.SHIPMENT_ORIGINS)
    attributed_df = tracing.attribute_shipments(
        sources.shipments,
        sources.purchases,
        sources.campaigns,
        sources.deals,
        sources.leads,
    )
    export = export_table(
        attributed_df, output_dir, "shipment_attribution", run_time, file_format
    )
    log.info("Wrote %d attributed rows to %s", export.row_count, export.path)
    return export


def _safe_folder_name(*columns: str) -> Column:
    """Build a short, filesystem-safe name, with a hash suffix so similar names do not collide."""
    slug = F.regexp_replace(F.concat_ws("_", *columns), "[^A-Za-z0-9_-]+", "_")
    digest = F.sha2(F.to_json(F.array(*columns)), 256)
    return F.concat_ws("-", F.substring(slug, 1, 80), F.substring(digest, 1, 16))
