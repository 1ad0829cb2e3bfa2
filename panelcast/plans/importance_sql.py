"""DuckDB SQL reference query for the random perturbations used in feature importance."""

from panelcast.plans.inputs_sql import ALL_CUSTOMERS_SPLIT, SPEC, format_each

_UNIFORM = """(('0x' || md5(concat_ws(':', 3, entity_id, feature, {0}))[:13])::BIGINT
    + 0.5::DOUBLE) / 2 ** 52 AS u{0}"""

PERTURBATION_DRAWS = f"""
WITH {ALL_CUSTOMERS_SPLIT},
features AS (
    SELECT entity_id, unnest({list(SPEC.features)}) AS feature
    FROM splits JOIN ends USING (entity_id) WHERE split = 'test' AND step_count <= 12
)
SELECT entity_id, feature,
    CASE WHEN list_contains({list(SPEC.categories)}, feature)
        THEN floor(u1 * (SELECT count(*) + 1 FROM model_codes c WHERE c.feature = f.feature))
        ELSE 0.5 + 0.1 * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2) END AS draw
FROM (SELECT *, {format_each(_UNIFORM, [1, 2])} FROM features) f"""
