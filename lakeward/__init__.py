"""lakeward: a medallion warehouse for CRM and ERP extracts, built on the Spark DataFrame API.

Raw extracts land as typed *bronze* tables, are cleaned and conformed into *silver*
tables, and are published as a *gold* star schema (two dimensions and a sales fact)
with surrogate keys, lineage columns, grain checks and all-or-nothing refreshes.
Profiles, scoreboards and star queries sit on top.

Layout:

- ``lakeward.schemas``     declared table schemas of the three layers
- ``lakeward.sources``     table readers, CSV ingest and the versioned table store
- ``lakeward.functions``   Column -> Column cleansing and check expressions
- ``lakeward.operators``   DataFrame -> DataFrame building blocks (dedup, numbering, joins, profiles)
- ``lakeward.plans``       the jobs: silver and gold builds, profiles, suites, reports, layouts
- ``lakeward.streaming``   incremental ingest and merge jobs on Structured Streaming
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
