"""DuckDB SQL reference query for :func:`staffgauge.plans.intake.refresh_workload_totals`."""

from staffgauge.plans.features_sql import HAS_KEYS, PROFESSION_LIST

REFRESHED_WORKLOAD_TOTALS = f"""
SELECT profession, il_kod, ilce_kod,
       coalesce(sum(islem_adeti), 0)::BIGINT AS work_count,
       coalesce(sum(islem_suresi), 0)::BIGINT AS work_duration,
       (sum(coalesce(islem_adeti, 0)) FILTER (early))::BIGINT AS previous_count,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, received_at < TIMESTAMP '2024-12-01' AS early FROM workload)
WHERE {HAS_KEYS} AND profession IN {PROFESSION_LIST}
GROUP BY ALL
"""
