"""DuckDB reference queries for the results of the ``volumes`` streams after all input has been processed."""

from roamledger.plans.volumes_sql import ITEMS

STREAM_CONTRACT_VOLUMES = f"""WITH {ITEMS}
SELECT contract_uuid, kind, item, sum(volume) AS volume, count(*) AS row_count, max(usage_month) AS latest_month
FROM items GROUP BY ALL"""

STREAM_STORED_VOLUMES = f"""WITH {ITEMS}
SELECT contract_uuid, kind, item, round(sum(volume), 4) AS volume, count(*) AS row_count FROM items GROUP BY ALL"""
