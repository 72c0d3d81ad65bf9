"""DuckDB SQL stating what the church queries return, over the raw ``account`` and ``opportunity`` views."""

from donorscope.plans.personas_sql import IS_CHURCH, PARSED_AMOUNT

YEAR_VALUE = "TRY_CAST(trim(first_gift_year) AS DOUBLE)"
IS_CLOSED = "coalesce(probability = '100%' OR TRY_CAST(trim(probability) AS DOUBLE) = 100, false)"

ACCOUNTS = f"""
accounts AS (
  SELECT account_id, record_type, {IS_CHURCH} AS is_church,
         CAST(trunc({YEAR_VALUE}) AS INTEGER) AS first_gift_year
  FROM account WHERE isfinite({YEAR_VALUE})
)"""

CLOSED = ACCOUNTS + f""",
closed AS (
  SELECT o.account_id, {PARSED_AMOUNT} AS amount, o.close_date,
         CAST(year(o.close_date) AS INTEGER) AS year, CAST(month(o.close_date) AS INTEGER) AS month,
         a.is_church, a.first_gift_year
  FROM opportunity o JOIN accounts a ON a.account_id = o.account_id
  WHERE {IS_CLOSED} AND o.close_date IS NOT NULL
)"""

CHURCH_FLAGS = f"SELECT account_id, record_type, {IS_CHURCH} AS is_church FROM account"

FIRST_GIFT_YEAR_CLEAN = "WITH" + ACCOUNTS + "\nSELECT * FROM accounts"

CLOSED_GIFTS = f"SELECT * FROM opportunity WHERE {IS_CLOSED}"

CLOSED_GIFTS_WITH_ACCOUNTS = "WITH" + CLOSED + "\nSELECT * FROM closed"

DONORS_GAINED_PER_YEAR = "WITH" + ACCOUNTS + """,
span AS (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT min(first_gift_year) FROM accounts),
                                                          (SELECT max(first_gift_year) FROM accounts) + 1))
SELECT s.year,
  count(a.account_id) AS total,
  count(a.account_id) FILTER (WHERE a.is_church) AS church,
  count(a.account_id) FILTER (WHERE NOT a.is_church) AS not_church
FROM span s LEFT JOIN accounts a ON a.first_gift_year = s.year GROUP BY s.year"""

CLOSED_GIVING_BY_YEAR = "WITH" + CLOSED + """,
span AS (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT min(year) FROM closed),
                                                          (SELECT max(year) FROM closed) + 1))
SELECT s.year,
  CAST(coalesce(sum(c.amount), 0) AS DECIMAL(38,2)) AS total,
  CAST(coalesce(sum(c.amount) FILTER (WHERE c.is_church), 0) AS DECIMAL(38,2)) AS church,
  CAST(coalesce(sum(c.amount) FILTER (WHERE NOT c.is_church), 0) AS DECIMAL(38,2)) AS not_church
FROM span s LEFT JOIN closed c ON c.year = s.year GROUP BY s.year"""

CLOSED_GIVING_BY_MONTH = "WITH" + CLOSED + """,
span AS (SELECT CAST(range AS INTEGER) AS month FROM range((SELECT min(month) FROM closed),
                                                           (SELECT max(month) FROM closed) + 1)),
recent AS (SELECT * FROM closed WHERE year >= 2022)
SELECT s.month,
  CAST(coalesce(sum(r.amount), 0) AS DECIMAL(38,2)) AS total,
  CAST(coalesce(sum(r.amount) FILTER (WHERE r.is_church), 0) AS DECIMAL(38,2)) AS church,
  CAST(coalesce(sum(r.amount) FILTER (WHERE NOT r.is_church), 0) AS DECIMAL(38,2)) AS not_church
FROM span s LEFT JOIN recent r ON r.month = s.month GROUP BY s.month"""

DISTINCT_RECORD_TYPES = "SELECT DISTINCT record_type FROM account"
