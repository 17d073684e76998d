"""SQL expressions and CTEs shared by the DuckDB statements."""

MEASURES = ("stock", "real", "outgoing")
COLUMNS = ("code", "description", "uom", *MEASURES, "mese_rif")


def expand_template(
    template: str, columns: tuple[str, ...] = MEASURES, separator: str = ", "
) -> str:
    """Render the template once per column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def union(template: str, columns: tuple[str, ...] = MEASURES) -> str:
    return expand_template(template, columns, " UNION ALL ")


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def upper(expr: str) -> str:
    """Uppercase an expression, expanding sharp s to SS explicitly because DuckDB's case mapping is one-to-one."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def normalize_text(expr: str) -> str:
    return strip(upper(expr))


def number(expr: str) -> str:
    parsed = f"try_cast({strip(expr)} AS DOUBLE)"
    pattern = r"[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def code(expr: str) -> str:
    return f"nullif(regexp_replace({upper(expr)}, '[^A-Z0-9]', '', 'g'), 'NAN')"


def is_missing_unit(expr: str) -> str:
    return f"coalesce({normalize_text(expr)}, '') IN ('', 'NAN', 'PAGINA', 'PAGES')"


def unit(expr: str) -> str:
    return (
        f"CASE WHEN {is_missing_unit(expr)} THEN 'KG' ELSE {normalize_text(expr)} END"
    )


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def percent(numerator: str, denominator: str) -> str:
    return f"round_even({numerator} / nullif({denominator}, 0) * 100 * 100, 0) / 100"


def level(
    stock: str, demand: str, safety_factor: str = "0.5", target_factor: str = "1.5"
) -> str:
    return (
        f"CASE WHEN {stock} < {safety_factor} * {demand} THEN 'SOTTO-SCORTA' "
        f"WHEN {stock} > {target_factor} * {demand} THEN 'OVERSTOCK' ELSE 'SCORTA OTTIMALE' END"
    )


def cleaning_ctes(source: str = "stock_lines", month: str = "mese_rif") -> str:
    """Build the CTEs ``valued`` (distinct rows with cleaned values) and ``cleaned`` (the first such row per key)."""
    return f"""
valued AS (
  SELECT DISTINCT src_idx, row_idx, {code("s.code")} AS code, description, {unit("uom")} AS uom,
         {expand_template(f"greatest(coalesce({number('@')}, 0), 0) AS @")}, {month} AS mese_rif, s.code AS spelling
  FROM {source} s
), cleaned AS (
  SELECT * EXCLUDE (spelling) FROM valued
  QUALIFY row_number() OVER (PARTITION BY code, description, mese_rif ORDER BY src_idx, row_idx) = 1
)"""


def kpi_base_cte(source: str = "stored_inventory") -> str:
    """Build the ``base`` CTE: rows in reporting months, with canonical month labels and missing measures set to 0."""
    return f"""
base AS (
  SELECT s.* REPLACE (m.mese_rif AS mese_rif, {expand_template(f"coalesce({nan_to_null('s.@')}, 0) AS @")}), m.mese_n
  FROM {source} s JOIN report_months m ON m.mese_rif = {normalize_text("s.mese_rif")}
)"""


ITEMS_CTES = f"""
means AS (
  SELECT code, count(*) AS righe, avg(outgoing) AS domanda_media, avg((stock + real) / 2) AS giacenza_media
  FROM base WHERE code IS NOT NULL GROUP BY code
), items AS (
  SELECT *, {level("giacenza_media", "domanda_media")} AS classe,
         CASE WHEN giacenza_media > 0 THEN domanda_media / giacenza_media ELSE 0 END AS tasso_mensile,
         CASE WHEN tasso_mensile > 1 THEN 'ALTA' WHEN tasso_mensile = 0 THEN 'NULLA'
              WHEN tasso_mensile BETWEEN 0 AND 0.2 THEN 'BASSA' ELSE 'MEDIA' END AS classe_rot
  FROM means
)"""

ITEM_MONTHS_CTE = f"""
item_months AS (
  SELECT code, mese_n, sum(outgoing) AS consumo, sum(stock) AS stock_tot, sum(real) AS real_tot,
         sum((stock + real) / 2) AS held, avg(outgoing) AS domanda, avg((stock + real) / 2) AS giacenza,
         {level("giacenza", "domanda")} AS classe
  FROM base WHERE code IS NOT NULL GROUP BY code, mese_n
)"""
