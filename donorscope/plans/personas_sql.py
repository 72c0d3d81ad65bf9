"""DuckDB SQL stating what the persona queries return, over the raw extract tables.

Each constant is an independent formulation used by the tests to check the
Spark plans: it reads the views ``account``, ``opportunity`` and ``address``
and uses DuckDB's own exact quantiles and ranks.
"""

# Money text read as decimal(18,2): letters, parentheses and white space removed,
# comma as decimal point, null unless a plain signed number remains.
MONEY_TEXT = r"replace(regexp_replace({col}, '[\pL()\s\pZ\x{{B}}\x{{85}}]', '', 'g'), ',', '.')"
PARSED_AMOUNT = (
    "CASE WHEN regexp_full_match(" + MONEY_TEXT + r", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
    "THEN TRY_CAST(" + MONEY_TEXT + " AS DECIMAL(18,2)) END"
).format(col="amount")

GIFTS = f"""
gifts AS (
  SELECT account_id, {PARSED_AMOUNT} AS amount, close_date,
         CAST(year(close_date) AS INTEGER) AS close_year, CAST(month(close_date) AS INTEGER) AS close_month
  FROM opportunity
)"""

SUMMARY = GIFTS + """,
agg AS (
  SELECT account_id,
    min(amount) AS amount_min, max(amount) AS amount_max,
    CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS amount_mean,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total,
    min(close_year) AS start_year, max(close_year) AS latest_year,
    min(close_month) AS first_month, avg(close_month) AS avg_month, max(close_month) AS latest_month,
    CAST(sum(CASE WHEN amount > 0 THEN CASE WHEN close_date IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT)
      AS non_zero_counts,
    count(*) FILTER (WHERE close_year = 2024) AS ty_rows,
    sum(amount) FILTER (WHERE close_year = 2024) AS ty_sum,
    count(amount) FILTER (WHERE close_year = 2024) AS ty_n,
    count(*) FILTER (WHERE close_year = 2023) AS py_rows,
    sum(amount) FILTER (WHERE close_year = 2023) AS py_sum,
    count(amount) FILTER (WHERE close_year = 2023) AS py_n
  FROM gifts GROUP BY account_id
),
summary AS (
  SELECT account_id, amount_min, amount_max, amount_mean, amount_total, start_year, latest_year,
    first_month, avg_month, latest_month, non_zero_counts,
    CASE WHEN ty_rows > 0 THEN ty_rows END AS this_year_non_zero_counts,
    CASE WHEN ty_rows > 0 THEN CAST(coalesce(ty_sum, 0) AS DECIMAL(28,2)) END AS this_year_amount_total,
    CASE WHEN ty_n > 0 THEN CAST(ty_sum AS DOUBLE) / ty_n END AS this_year_amount_mean,
    CASE WHEN py_rows > 0 THEN py_rows END AS prev_year_non_zero_counts,
    CASE WHEN py_rows > 0 THEN CAST(coalesce(py_sum, 0) AS DECIMAL(28,2)) END AS prev_year_amount_total,
    CASE WHEN py_n > 0 THEN CAST(py_sum AS DOUBLE) / py_n END AS prev_year_amount_mean,
    2024 - start_year AS account_age,
    2024 - latest_year AS dormancy_years,
    CASE WHEN 2024 - start_year <> 0 THEN CAST(amount_total AS DOUBLE) / (2024 - start_year) END
      AS average_total_donation,
    CASE WHEN 2024 - start_year <> 0 THEN CAST(non_zero_counts AS DOUBLE) / (2024 - start_year) END
      AS average_time_between_donation
  FROM agg
)"""

VALUE = SUMMARY + """,
value AS (SELECT * FROM summary WHERE amount_total > 0)"""

DONORS = VALUE + """,
th AS (
  SELECT quantile_cont(CAST(amount_total AS DOUBLE), 0.33) AS q33,
         quantile_cont(CAST(amount_total AS DOUBLE), 0.67) AS q67,
         quantile_cont(CAST(dormancy_years AS DOUBLE), 0.5) AS med
  FROM value
),
donors AS (
  SELECT v.*,
    CASE WHEN v.dormancy_years < th.med THEN
           CASE WHEN v.amount_total <= th.q33 THEN 'Yara' WHEN v.amount_total >= th.q67 THEN 'Gary' ELSE 'Ryan' END
         ELSE
           CASE WHEN v.amount_total <= th.q33 THEN 'Beth' WHEN v.amount_total >= th.q67 THEN 'Laura' ELSE 'Peter' END
    END AS persona
  FROM value v, th WHERE v.dormancy_years IS NOT NULL
),
profile(persona, "group", display_order) AS (
  VALUES ('Gary', 'Gold', 1), ('Ryan', 'Green', 2), ('Yara', 'Light Blue', 3),
         ('Laura', 'Purple', 4), ('Peter', 'Dark Blue', 5), ('Beth', 'Red', 6)
)"""

ACCOUNT_CLOSE_MONTHS = """
SELECT account_id, last_close_date, CAST(month(last_close_date) AS INTEGER) AS last_close_month FROM account
"""

GIFT_CLOSE_PERIODS = "WITH" + GIFTS + "\nSELECT * FROM gifts"

GIFT_AMOUNT_NORMALIZE = f"SELECT opportunity_id, amount, {PARSED_AMOUNT} AS amount_value FROM opportunity"

DONOR_SUMMARY = "WITH" + SUMMARY + "\nSELECT * FROM summary"

DONOR_AMOUNT_STATS = "WITH" + SUMMARY + """
SELECT account_id, amount_min, amount_max, amount_mean, amount_total FROM summary"""

DONOR_DATE_STATS = "WITH" + SUMMARY + """
SELECT account_id, start_year, latest_year, first_month, avg_month, latest_month FROM summary"""

DONOR_GIFT_COUNTS = "WITH" + SUMMARY + "\nSELECT account_id, non_zero_counts FROM summary"

DONOR_YEAR_COMPARISON = "WITH" + SUMMARY + """
SELECT account_id, this_year_non_zero_counts, this_year_amount_total, this_year_amount_mean,
       prev_year_non_zero_counts, prev_year_amount_total, prev_year_amount_mean FROM summary"""

DONOR_TENURE_METRICS = "WITH" + SUMMARY + """
SELECT account_id, account_age, dormancy_years, average_total_donation, average_time_between_donation FROM summary"""

VALUE_DONORS = "WITH" + VALUE + """
SELECT account_id, amount_total, non_zero_counts, dormancy_years FROM value"""

POTENTIAL_DONORS = "WITH" + SUMMARY + """
SELECT account_id, amount_total, account_age, dormancy_years FROM summary WHERE amount_total <= 0"""

YEARLY_GIVING_FLAGS = "WITH" + GIFTS + """,
counts AS (
  SELECT account_id,
    count(*) FILTER (WHERE close_year = 2019) AS times_donated_2019,
    count(*) FILTER (WHERE close_year = 2020) AS times_donated_2020,
    count(*) FILTER (WHERE close_year = 2021) AS times_donated_2021,
    count(*) FILTER (WHERE close_year = 2022) AS times_donated_2022,
    count(*) FILTER (WHERE close_year = 2023) AS times_donated_2023,
    count(*) FILTER (WHERE close_year = 2024) AS times_donated_2024
  FROM gifts WHERE amount > 0 AND close_year BETWEEN 2019 AND 2024 GROUP BY account_id
)
SELECT *,
  CAST(times_donated_2019 > 0 AS INTEGER) AS flag_donated_2019, CAST(times_donated_2020 > 0 AS INTEGER) AS flag_donated_2020,
  CAST(times_donated_2021 > 0 AS INTEGER) AS flag_donated_2021, CAST(times_donated_2022 > 0 AS INTEGER) AS flag_donated_2022,
  CAST(times_donated_2023 > 0 AS INTEGER) AS flag_donated_2023, CAST(times_donated_2024 > 0 AS INTEGER) AS flag_donated_2024,
  CAST((times_donated_2019 > 0) AS INTEGER) + CAST((times_donated_2020 > 0) AS INTEGER)
  + CAST((times_donated_2021 > 0) AS INTEGER) + CAST((times_donated_2022 > 0) AS INTEGER)
  + CAST((times_donated_2023 > 0) AS INTEGER) + CAST((times_donated_2024 > 0) AS INTEGER) AS last_5_non0_years
FROM counts"""

ADDRESS_DISTRIBUTION = """
SELECT state, city, count(*) AS address_count FROM address
WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city"""

_PROBS = "[0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0]"
DONOR_QUANTILE_SUMMARY = "WITH" + VALUE + f""",
q AS (
  SELECT quantile_cont(CAST(amount_total AS DOUBLE), {_PROBS}) AS a,
         quantile_cont(CAST(non_zero_counts AS DOUBLE), {_PROBS}) AS n,
         quantile_cont(CAST(dormancy_years AS DOUBLE), {_PROBS}) AS d
  FROM value
)
SELECT CAST(unnest(CAST({_PROBS} AS DOUBLE[])) AS DOUBLE) AS quantile, unnest(a) AS amount_total,
       unnest(n) AS non_zero_counts, unnest(d) AS dormancy_years
FROM q"""

DONOR_PERCENTILE_RANKS = "WITH" + VALUE + """
SELECT account_id,
  CASE WHEN amount_total IS NOT NULL THEN
    ((rank() OVER (ORDER BY amount_total) - 1) + (count(*) OVER (PARTITION BY amount_total) + 1) / 2.0)
    / count(amount_total) OVER () END AS amount_total_percentiles,
  CASE WHEN non_zero_counts IS NOT NULL THEN
    ((rank() OVER (ORDER BY non_zero_counts) - 1) + (count(*) OVER (PARTITION BY non_zero_counts) + 1) / 2.0)
    / count(non_zero_counts) OVER () END AS non_zero_counts_percentiles,
  CASE WHEN dormancy_years IS NOT NULL THEN
    ((rank() OVER (ORDER BY dormancy_years) - 1) + (count(*) OVER (PARTITION BY dormancy_years) + 1) / 2.0)
    / count(dormancy_years) OVER () END AS dormancy_years_percentiles
FROM value"""

PERSONA_THRESHOLDS = "WITH" + VALUE + """
SELECT quantile_cont(CAST(amount_total AS DOUBLE), 0.33) AS q33,
       quantile_cont(CAST(amount_total AS DOUBLE), 0.67) AS q67,
       quantile_cont(CAST(dormancy_years AS DOUBLE), 0.5) AS median_dormancy
FROM value"""

DONOR_PERSONAS = "WITH" + DONORS + """
SELECT account_id, amount_total, dormancy_years, persona FROM donors"""

PERSONA_PROFILES = "WITH" + DONORS + """
SELECT d.account_id, d.persona, p."group", p.display_order FROM donors d JOIN profile p USING (persona)"""

PERSONAS_PRESENT = "WITH" + DONORS + """
SELECT DISTINCT d.persona, p.display_order FROM donors d JOIN profile p USING (persona)"""

ACCOUNTS_WITH_PERSONAS = "WITH" + DONORS + """
SELECT a.account_id, a.record_type, CAST(month(a.last_close_date) AS INTEGER) AS last_close_month,
       d.amount_total, d.dormancy_years, d.persona, p."group"
FROM account a LEFT JOIN donors d ON a.account_id = d.account_id LEFT JOIN profile p ON d.persona = p.persona"""

DONOR_HISTOGRAMS = "WITH" + DONORS + """,
edges(measure, bin, bin_lo, bin_hi, last) AS (VALUES
  ('amount_total', 1, 0.0, 500.0, false), ('amount_total', 2, 500.0, 1000.0, false),
  ('amount_total', 3, 1000.0, 5000.0, false), ('amount_total', 4, 5000.0, 10000.0, false),
  ('amount_total', 5, 10000.0, 100000.0, true),
  ('non_zero_counts', 1, 0.0, 5.0, false), ('non_zero_counts', 2, 5.0, 10.0, false),
  ('non_zero_counts', 3, 10.0, 50.0, false), ('non_zero_counts', 4, 50.0, 100.0, true),
  ('dormancy_years', 1, 0.0, 2.0, false), ('dormancy_years', 2, 2.0, 4.0, false),
  ('dormancy_years', 3, 4.0, 6.0, false), ('dormancy_years', 4, 6.0, 8.0, false),
  ('dormancy_years', 5, 8.0, 10.0, false), ('dormancy_years', 6, 10.0, 20.0, true)
),
long AS (
  SELECT 'amount_total' AS measure, CAST(amount_total AS DOUBLE) AS v FROM donors
  UNION ALL SELECT 'non_zero_counts', CAST(non_zero_counts AS DOUBLE) FROM donors
  UNION ALL SELECT 'dormancy_years', CAST(dormancy_years AS DOUBLE) FROM donors
)
SELECT e.measure, e.bin, e.bin_lo, e.bin_hi,
  (SELECT count(*) FROM long l WHERE l.measure = e.measure AND l.v >= e.bin_lo
     AND (l.v < e.bin_hi OR (e.last AND l.v = e.bin_hi))) AS donors
FROM edges e"""

PERSONA_STATS = "WITH" + DONORS + """
SELECT persona,
  round_even(CAST(sum(amount_total) AS DOUBLE), 2) AS amount_total_sum,
  round_even(CAST(sum(amount_total) AS DOUBLE) / count(*), 2) AS amount_total_mean,
  count(*) AS accounts,
  round_even(CAST(coalesce(sum(non_zero_counts), 0) AS DOUBLE), 2) AS gifts_sum,
  round_even(CAST(sum(non_zero_counts) AS DOUBLE) / nullif(count(non_zero_counts), 0), 2) AS gifts_mean,
  round_even(avg(CAST(dormancy_years AS DOUBLE)), 2) AS dormancy_mean
FROM donors GROUP BY persona"""

PERSONA_GIFT_ACTIVITY = "WITH" + DONORS + """
SELECT persona, CAST(coalesce(sum(non_zero_counts), 0) AS BIGINT) AS gifts FROM donors GROUP BY persona"""

TOP_DONORS_PER_PERSONA = "WITH" + DONORS + """,
ranked AS (
  SELECT persona, CAST(row_number() OVER (PARTITION BY persona ORDER BY amount_total DESC, account_id ASC NULLS LAST)
         AS INTEGER) AS rank, account_id, amount_total, non_zero_counts, dormancy_years FROM donors
)
SELECT * FROM ranked WHERE rank <= 10"""

PERSONA_BY_STATE = "WITH" + DONORS + """
SELECT a.state, d.persona, count(DISTINCT d.account_id) AS donors
FROM donors d JOIN address a ON a.account_id = d.account_id
WHERE a.state IS NOT NULL GROUP BY a.state, d.persona"""

CHURCH_STRIP = (r"regexp_replace(record_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}"
                r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')")
IS_CHURCH = f"coalesce(lower({CHURCH_STRIP}) IN ('church', 'temple', 'religious institution'), false)"

CHURCH_PERSONA_MIX = "WITH" + DONORS + f""",
flags AS (SELECT account_id, {IS_CHURCH} AS is_church FROM account)
SELECT d.persona, f.is_church, count(*) AS donors, CAST(sum(d.amount_total) AS DECIMAL(38,2)) AS amount_total
FROM donors d JOIN flags f ON f.account_id = d.account_id GROUP BY d.persona, f.is_church"""

DONOR_RETENTION_BY_YEAR = "WITH" + GIFTS + """,
active AS (SELECT DISTINCT account_id, close_year AS year FROM gifts
           WHERE amount > 0 AND close_year IS NOT NULL AND account_id IS NOT NULL),
firsts AS (SELECT account_id, min(year) AS first_year FROM active GROUP BY account_id),
span AS (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT min(year) FROM active), (SELECT max(year) FROM active) + 1)),
counts AS (
  SELECT s.year,
    (SELECT count(*) FROM active a WHERE a.year = s.year) AS donors,
    (SELECT count(*) FROM firsts f WHERE f.first_year = s.year) AS new_donors,
    (SELECT count(*) FROM active a JOIN active b ON b.account_id = a.account_id AND b.year = a.year - 1
      WHERE a.year = s.year) AS retained,
    (SELECT count(*) FROM active b WHERE b.year = s.year - 1
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.account_id = b.account_id AND a.year = s.year)) AS lapsed
  FROM span s
)
SELECT year, donors, new_donors, retained, lapsed,
  CASE WHEN lag(donors) OVER (ORDER BY year) > 0 THEN CAST(retained AS DOUBLE) / lag(donors) OVER (ORDER BY year) END
    AS retention_rate
FROM counts"""

PERSONA_GIVING_BY_YEAR = "WITH" + DONORS + """
SELECT d.persona, g.close_year AS year, count(*) AS gifts, count(DISTINCT g.account_id) AS donors,
       CAST(coalesce(sum(g.amount), 0) AS DECIMAL(38,2)) AS amount_total
FROM gifts g JOIN donors d ON d.account_id = g.account_id
WHERE g.close_year IS NOT NULL GROUP BY d.persona, g.close_year"""


def _snapshot(year: int, name: str) -> str:
    """Labelled donors from gifts closed by the end of ``year`` (or undated), measured at that year."""
    return f"""
s{year} AS (
  SELECT account_id, min(amount) AS amount_min, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total,
         {year} - max(close_year) AS dormancy_years
  FROM gifts WHERE close_year IS NULL OR close_year <= {year} GROUP BY account_id
),
v{year} AS (SELECT * FROM s{year} WHERE amount_total > 0),
t{year} AS (SELECT quantile_cont(CAST(amount_total AS DOUBLE), 0.33) AS q33,
                   quantile_cont(CAST(amount_total AS DOUBLE), 0.67) AS q67,
                   quantile_cont(CAST(dormancy_years AS DOUBLE), 0.5) AS med FROM v{year}),
p{year} AS (
  SELECT v.account_id,
    CASE WHEN v.dormancy_years < t.med THEN
           CASE WHEN v.amount_total <= t.q33 THEN 'Yara' WHEN v.amount_total >= t.q67 THEN 'Gary' ELSE 'Ryan' END
         ELSE
           CASE WHEN v.amount_total <= t.q33 THEN 'Beth' WHEN v.amount_total >= t.q67 THEN 'Laura' ELSE 'Peter' END
    END AS {name}
  FROM v{year} v, t{year} t WHERE v.dormancy_years IS NOT NULL AND v.account_id IS NOT NULL
)"""


PERSONA_TRANSITIONS = "WITH" + GIFTS + "," + _snapshot(2023, "persona_before") + "," \
    + _snapshot(2024, "persona_after") + """
SELECT p2023.persona_before, p2024.persona_after, count(*) AS donors
FROM p2023 FULL JOIN p2024 ON p2023.account_id = p2024.account_id
GROUP BY 1, 2"""

LAPSED_VALUE_DONORS = "WITH" + DONORS + """
SELECT account_id, persona, amount_total, non_zero_counts, latest_year, dormancy_years
FROM donors WHERE dormancy_years >= 2"""
