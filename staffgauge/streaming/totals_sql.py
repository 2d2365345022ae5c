"""DuckDB SQL for the expected final state of the :mod:`staffgauge.streaming.totals` tables."""

from staffgauge.plans.features_sql import HAS_KEYS, PROFESSION_LIST

_SUMS = """coalesce(sum(islem_adeti), 0)::BIGINT AS work_count,
           coalesce(sum(islem_suresi), 0)::BIGINT AS work_duration, count(*) AS entries"""

CURRENT_WORKLOAD_TOTALS = f"""
SELECT profession, il_kod, ilce_kod, {_SUMS}, max(received_at) AS last_received_at
FROM workload WHERE {HAS_KEYS} AND profession IN {PROFESSION_LIST} GROUP BY ALL
"""

MONTHLY_WORKLOAD = f"""
SELECT profession, il_kod, date_trunc('month', worked_at)::DATE AS month_start, {_SUMS},
       count(*) FILTER (date_diff('month', worked_at, received_at) > 0) AS late_entries
FROM workload
WHERE {HAS_KEYS} AND profession IN {PROFESSION_LIST} AND worked_at IS NOT NULL
GROUP BY ALL
"""
