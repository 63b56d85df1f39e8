"""DuckDB SQL equivalent of the pattern mining job's result."""

from orderlens.plans.mining_sql import ASSOCIATION_RULES

PATTERN_MINING_JOB = f"""{ASSOCIATION_RULES}
ORDER BY lift DESC, confidence DESC, support DESC, antecedent, consequent LIMIT 30"""
