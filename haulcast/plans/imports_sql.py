"""DuckDB SQL reference query for importing legacy text exports."""

from haulcast.plans.common_sql import flag_to_int, site_time_to_instant


def _field_by_aliases(*aliases: str) -> str:
    return f"fields[list_position(list_transform(header, lambda name: name IN {list(aliases)}), true)]"


def _parse_decimal(column: str) -> str:
    value = f"TRY_CAST({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, '[-+.eE0-9]+') AND isfinite({value}), {value}, NULL) AS {column}"


LEGACY_CYCLES = rf"""
WITH files AS (SELECT file_id, string_split(replace(body, e'\r\n', e'\n'), e'\n') AS lines FROM legacy_exports),
lines AS (
    SELECT file_id, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1)::INT AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM files),
texts AS (
    SELECT file_id, line_no, {_field_by_aliases("equipo", "Equipo")} AS entity, {_field_by_aliases("date", "Date")} AS end_ts,
           {_field_by_aliases("cantidad", "Cantidad")} AS quantity, {_field_by_aliases("cantidad_anterior", "Cantidad_A")} AS prev_quantity,
           {_field_by_aliases("carga_normal")} AS is_normal, {_field_by_aliases("carga_normal_anterior", "carga_normal_A")} AS prev_normal,
           {_field_by_aliases("diff_hrs", "diff hrs")} AS elapsed, {_field_by_aliases("suma_toneladas", "suma toneladas")} AS payload
    FROM lines WHERE line_no > 1 AND len(fields) = len(header)),
parsed AS (
    SELECT *, try_strptime(end_ts, ['%d-%m-%Y %H:%M:%S', '%Y-%m-%d']) AS guess,
           if(end_ts IN (strftime(guess, '%d-%m-%Y %H:%M:%S'), strftime(guess, '%Y-%m-%d')), guess, NULL) AS wall
    FROM texts WHERE entity IS NOT NULL AND end_ts IS NOT NULL)
SELECT file_id, line_no, if(regexp_full_match(entity, '[-+]?[0-9]+'), TRY_CAST(entity AS BIGINT), NULL) AS entity,
       {site_time_to_instant("wall")} AS end_ts, {_parse_decimal("quantity")}, {_parse_decimal("prev_quantity")},
       {flag_to_int("is_normal")} = 1 AS is_normal, {flag_to_int("prev_normal")} = 1 AS prev_normal,
       {_parse_decimal("elapsed")}, {_parse_decimal("payload")}
FROM parsed
"""
