"""DuckDB formulations of the reports on giving over time and campaigns' reach, for the tests.

They compare every gift with every month, and every donor with every campaign, as the definitions say.
"""

from donorscope.plans.churches_sql import IS_CLOSED
from donorscope.plans.personas_sql import DONOR_PERSONAS, PARSED_AMOUNT

COUNTED = f"{IS_CLOSED} AND {PARSED_AMOUNT} > 0"

CURRENT_GIFTS = f"""
    SELECT account_id, close_date::DATE AS day, {PARSED_AMOUNT} AS amount
    FROM (SELECT DISTINCT * FROM opportunity QUALIFY rank() OVER (PARTITION BY opportunity_id ORDER BY last_modified DESC) = 1)
    WHERE {COUNTED} AND account_id IS NOT NULL AND year(close_date) <= 2024"""

GIVING_KNOWN_AT = f"""
WITH versions AS (SELECT DISTINCT opportunity_id, last_modified, {COUNTED} AS counts, {PARSED_AMOUNT} AS amount, close_date::DATE AS day
                  FROM opportunity),
     months AS (SELECT last_day(m::DATE) AS month_end FROM (SELECT unnest(generate_series(
         date_trunc('month', min(last_modified))::TIMESTAMP, max(last_modified), INTERVAL 1 MONTH)) AS m FROM opportunity)),
     shown AS (SELECT month_end, v.* FROM months JOIN versions v ON v.last_modified::DATE <= month_end
               QUALIFY row_number() OVER (PARTITION BY month_end, opportunity_id ORDER BY last_modified DESC) = 1),
     latest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY last_modified DESC) = 1),
     known AS (SELECT month_end, count(*) AS n, sum(amount) AS amount FROM shown WHERE counts AND day <= month_end GROUP BY 1),
     final AS (SELECT month_end, count(*) AS n, sum(amount) AS amount FROM months JOIN latest ON day <= month_end WHERE counts GROUP BY 1)
SELECT month_end, coalesce(k.n, 0) AS known_gifts, coalesce(k.amount, 0) AS known_amount,
       coalesce(f.n, 0) AS final_gifts, coalesce(f.amount, 0) AS final_amount
FROM months LEFT JOIN known k USING (month_end) LEFT JOIN final f USING (month_end)"""

DONOR_SURVIVAL_BY_PERSONA = f"""
WITH gifts AS ({CURRENT_GIFTS}), personas AS ({DONOR_PERSONAS}), days AS (SELECT DISTINCT account_id, day FROM gifts),
     waits AS (SELECT persona, d.day, (SELECT min(n.day) FROM days n WHERE n.account_id = d.account_id AND n.day > d.day) AS next
               FROM days d JOIN personas USING (account_id)),
     lengths AS (SELECT persona, date_diff('day', day, coalesce(next, DATE '2024-12-31')) AS days, next IS NOT NULL AS ended FROM waits),
     steps AS (SELECT a.persona, a.days, (SELECT count(*) FROM lengths b WHERE b.persona = a.persona AND b.days >= a.days) AS at_risk,
                      count(*) AS returned FROM lengths a WHERE ended GROUP BY 1, 2)
SELECT persona, days, at_risk, returned, (SELECT product(1 - b.returned / b.at_risk) FROM steps b
                                          WHERE b.persona = a.persona AND b.days <= a.days) AS survival
FROM steps a"""

MATCHED_CAMPAIGN_LIFT = f"""
WITH gifts AS ({CURRENT_GIFTS}), sent AS (SELECT campaign_id, sent_date::DATE AS sent FROM campaign WHERE sent_date IS NOT NULL),
     donors AS (SELECT campaign_id, account_id, max(year(day)) FILTER (day < sent) AS latest, least(count(*) FILTER (day < sent), 5) AS n,
                       coalesce(bool_or(day BETWEEN sent AND sent + 30), false)::INT AS responded
                FROM sent, gifts GROUP BY 1, 2 HAVING n > 0),
     got AS (SELECT DISTINCT campaign_id, account_id, true AS reached FROM tracking JOIN contact USING (contact_id)
             WHERE activity IS DISTINCT FROM 'Bounced' AND account_id IS NOT NULL),
     kinds AS (SELECT campaign_id, latest, n, count(*) FILTER (reached) AS reached, sum(responded) FILTER (reached) AS responded,
                      avg(responded) FILTER (reached IS NULL) AS usual FROM donors LEFT JOIN got USING (campaign_id, account_id) GROUP BY 1, 2, 3),
     totals AS (SELECT campaign_id, sum(reached) AS reached, coalesce(sum(reached) FILTER (usual IS NOT NULL), 0) AS compared,
                       sum(responded) FILTER (usual IS NOT NULL) AS responded, sum(reached * usual) AS expected FROM kinds GROUP BY 1)
SELECT campaign_id, coalesce(reached, 0) AS reached_donors, coalesce(compared, 0) AS compared_donors,
       CASE WHEN compared > 0 THEN responded / compared END AS response_rate, CASE WHEN compared > 0 THEN expected / compared END AS expected_rate,
       CASE WHEN compared > 0 THEN (responded - expected) / compared END AS lift
FROM sent LEFT JOIN totals USING (campaign_id)"""
