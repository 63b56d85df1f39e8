"""DuckDB SQL equivalent of the refresh job's result, expressed as two full rebuilds."""

from orderlens.jobs.forecast_sql import DEMAND_FORECAST_JOB
from orderlens.jobs.incremental_sql import CHANGED_ORDERS
from orderlens.jobs.kpis_sql import KPI_REPORT
from orderlens.plans.delay_sql import DELAY_FEATURES
from orderlens.plans.mining_sql import ABC_CATEGORIES
from orderlens.plans.segments_sql import RFM_SCALED

_HEADLINE_METRICS = f"""
SELECT 'kpi' AS analysis, kpi AS figure, value FROM ({KPI_REPORT})
UNION ALL SELECT 'forecast', category, mae FROM ({DEMAND_FORECAST_JOB})
UNION ALL SELECT 'delay', unnest(['orders', 'late_rate']), unnest([count(*), avg(late)])
    FROM ({DELAY_FEATURES})
UNION ALL SELECT 'segments', 'customers', count(*) FROM ({RFM_SCALED})
UNION ALL SELECT 'mining', dominant_category, gmv FROM ({ABC_CATEGORIES})"""

REFRESH_ANALYSES_JOB = f"""
WITH {CHANGED_ORDERS}
SELECT analysis, figure, built.value AS value_before, merged.value AS value_after
FROM ({_HEADLINE_METRICS}) built
FULL JOIN (WITH shop_orders AS (FROM changed_orders) FROM ({_HEADLINE_METRICS})) merged
USING (analysis, figure)"""
