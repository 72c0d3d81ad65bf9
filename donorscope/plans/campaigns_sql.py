"""DuckDB SQL stating what the campaign queries return, over the raw extract views.

The seven-day windows are written as literal range self-joins, so they check
the per-date window rewrite used by the Spark plans.
"""

from donorscope.plans.personas_sql import DONORS

ENGAGEMENT = """
twc AS (
  SELECT t.campaign_id, t.campaign_name, t.contact_id, t.activity, t.activity_date,
         c.campaign_name AS campaign_name_campaign, c.num_opens, c.num_clicks, c.num_recipients, c.num_unsubscribed
  FROM tracking t LEFT JOIN campaign c ON t.campaign_id = c.campaign_id AND t.campaign_name = c.campaign_name
),
eng AS (
  SELECT twc.*, p.account_id, p.gender, p.last_gift_date, p.total_gifts
  FROM twc LEFT JOIN contact p ON twc.contact_id = p.contact_id
)"""

TRACKING_WITH_CAMPAIGNS = "WITH" + ENGAGEMENT + "\nSELECT * FROM twc"

ENGAGEMENT_EVENTS = "WITH" + ENGAGEMENT + """
SELECT campaign_id, campaign_name, contact_id, activity, num_opens, num_clicks, num_recipients, num_unsubscribed,
       gender, last_gift_date, total_gifts FROM eng"""

ACTIVITY_CATEGORIES = """
SELECT campaign_id, contact_id, activity,
       CASE WHEN activity = 'Unsubscribed' THEN 'Unsubscribed' ELSE 'Others' END AS activity_cat FROM tracking"""

DISTINCT_ACTIVITIES = "SELECT DISTINCT activity FROM tracking"

ENGAGEMENT_COHORT_FILTER = "WITH" + ENGAGEMENT + """
SELECT campaign_id, contact_id, activity, gender, total_gifts FROM eng
WHERE activity = 'Opened' AND gender IN ('Male', 'Female')"""

CAMPAIGN_PERFORMANCE = "WITH" + ENGAGEMENT + """
SELECT campaign_id, min(campaign_name_campaign) AS campaign_name,
  CAST(coalesce(sum(num_opens), 0) AS BIGINT) AS num_opens, CAST(coalesce(sum(num_clicks), 0) AS BIGINT) AS num_clicks,
  min(num_recipients) AS num_recipients
FROM eng WHERE campaign_id IS NOT NULL GROUP BY campaign_id"""

CAMPAIGN_ENGAGEMENT_TOTALS = ENGAGEMENT + """,
ce AS (
  SELECT campaign_id, CAST(coalesce(sum(num_opens), 0) AS BIGINT) AS num_opens,
         CAST(coalesce(sum(num_unsubscribed), 0) AS BIGINT) AS num_unsubscribed
  FROM eng WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)"""

CAMPAIGN_ENGAGEMENT = "WITH" + CAMPAIGN_ENGAGEMENT_TOTALS + "\nSELECT * FROM ce"

HIGHEST_UNSUBSCRIBE_CAMPAIGNS = "WITH" + CAMPAIGN_ENGAGEMENT_TOTALS + """
SELECT CAST(row_number() OVER (ORDER BY num_unsubscribed DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, num_opens, num_unsubscribed
FROM ce ORDER BY num_unsubscribed DESC, campaign_id LIMIT 5"""

OPENS = """
opens AS (SELECT campaign_id, count(*) AS opened_events FROM tracking
          WHERE activity = 'Opened' AND campaign_id IS NOT NULL GROUP BY campaign_id),
top_opened AS (SELECT CAST(row_number() OVER (ORDER BY opened_events DESC, campaign_id) AS INTEGER) AS rank,
                      campaign_id, opened_events FROM opens ORDER BY opened_events DESC, campaign_id LIMIT 10)"""

OPENS_PER_CAMPAIGN = "WITH" + OPENS + "\nSELECT * FROM opens"

TOP_CAMPAIGNS_BY_OPEN_EVENTS = "WITH" + OPENS + "\nSELECT * FROM top_opened"

HIGHEST = """
highest AS (
  SELECT CAST(row_number() OVER (ORDER BY num_opens DESC NULLS LAST, num_clicks DESC NULLS LAST, campaign_id)
         AS INTEGER) AS position, campaign_id, campaign_name, num_opens, num_clicks, num_recipients
  FROM campaign ORDER BY num_opens DESC NULLS LAST, num_clicks DESC NULLS LAST, campaign_id LIMIT 5
),
bottom AS (
  SELECT campaign_id, campaign_name, num_opens, num_clicks, num_recipients FROM campaign
  ORDER BY num_opens ASC NULLS LAST, num_clicks ASC NULLS LAST, campaign_id LIMIT 5
),
lowest AS (
  SELECT CAST(row_number() OVER (ORDER BY num_opens DESC NULLS LAST, num_clicks DESC NULLS LAST, campaign_id)
         AS INTEGER) AS position, * FROM bottom
),
board AS (
  SELECT 'highest' AS side, * FROM highest UNION ALL SELECT 'lowest' AS side, * FROM lowest
)"""

HIGHEST_PERFORMING_CAMPAIGNS = "WITH" + HIGHEST + "\nSELECT * FROM highest"

LOWEST_PERFORMING_CAMPAIGNS = "WITH" + HIGHEST + "\nSELECT * FROM lowest"

CAMPAIGN_LEADERBOARD = "WITH" + HIGHEST + "\nSELECT * FROM board"

LEADERBOARD_REPORT = "WITH" + HIGHEST + """
SELECT side, position, campaign_id, campaign_name,
  coalesce(format('{:,}', num_opens), '') AS opens, coalesce(format('{:,}', num_clicks), '') AS clicks,
  coalesce(format('{:,}', num_recipients), '') AS recipients
FROM board"""

GIFTS_BY_ACTIVITY_TOTALS = ENGAGEMENT + """,
gba AS (SELECT campaign_id, activity, CAST(coalesce(sum(total_gifts), 0) AS DECIMAL(38,2)) AS gifts_total
        FROM eng GROUP BY campaign_id, activity),
gbc AS (SELECT campaign_id, CASE WHEN activity = 'Unsubscribed' THEN 'Unsubscribed' ELSE 'Others' END AS activity_cat,
               CAST(coalesce(sum(total_gifts), 0) AS DECIMAL(38,2)) AS gifts_total
        FROM eng GROUP BY 1, 2)"""

GIFTS_BY_ACTIVITY = "WITH" + GIFTS_BY_ACTIVITY_TOTALS + "\nSELECT * FROM gba"

GIFTS_BY_ACTIVITY_CATEGORY = "WITH" + GIFTS_BY_ACTIVITY_TOTALS + "\nSELECT * FROM gbc"

TOP_CAMPAIGNS_PER_ACTIVITY = "WITH" + GIFTS_BY_ACTIVITY_TOTALS + """,
r AS (SELECT activity, CAST(row_number() OVER (PARTITION BY activity ORDER BY gifts_total DESC,
             campaign_id ASC NULLS LAST) AS INTEGER) AS rank, campaign_id, gifts_total
      FROM gba WHERE activity IS NOT NULL)
SELECT * FROM r WHERE rank <= 5"""

TOP_CAMPAIGNS_PER_CATEGORY = "WITH" + GIFTS_BY_ACTIVITY_TOTALS + """,
r AS (SELECT activity_cat, CAST(row_number() OVER (PARTITION BY activity_cat ORDER BY gifts_total DESC,
             campaign_id ASC NULLS LAST) AS INTEGER) AS rank, campaign_id, gifts_total FROM gbc)
SELECT * FROM r WHERE rank <= 5"""

TOP_CAMPAIGNS_BY_COUNT = "WITH" + ENGAGEMENT + """,
c AS (SELECT CASE WHEN activity = 'Unsubscribed' THEN 'Unsubscribed' ELSE 'Others' END AS activity_cat,
             campaign_id, count(*) AS events FROM eng WHERE campaign_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT activity_cat, CAST(row_number() OVER (PARTITION BY activity_cat ORDER BY events DESC, campaign_id)
             AS INTEGER) AS rank, campaign_id, events FROM c)
SELECT * FROM r WHERE rank <= 5"""

GENDER_ENGAGEMENT = "WITH" + ENGAGEMENT + """
SELECT gender,
  count(num_opens) AS num_opens_count, CAST(round_even(avg(CAST(num_opens AS DOUBLE)), 0) AS BIGINT) AS num_opens_mean,
  count(total_gifts) AS total_gifts_count,
  CAST(round_even(CAST(sum(total_gifts) AS DOUBLE) / nullif(count(total_gifts), 0), 0) AS BIGINT) AS total_gifts_mean,
  count(num_clicks) AS num_clicks_count, CAST(round_even(avg(CAST(num_clicks AS DOUBLE)), 0) AS BIGINT) AS num_clicks_mean
FROM eng WHERE gender IN ('Male', 'Female') GROUP BY gender"""

GENDER_AVG_GIFTS = "WITH" + ENGAGEMENT + """
SELECT gender, CAST(round_even(CAST(sum(total_gifts) AS DOUBLE) / nullif(count(total_gifts), 0), 0) AS BIGINT)
       AS avg_total_gifts
FROM eng WHERE gender IN ('Male', 'Female') GROUP BY gender"""

TOP_GIFTS = ENGAGEMENT + """,
sums AS (SELECT campaign_id, CAST(coalesce(sum(total_gifts), 0) AS DECIMAL(38,2)) AS gifts_total
         FROM eng WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
top_gifts AS (SELECT CAST(row_number() OVER (ORDER BY gifts_total DESC, campaign_id) AS INTEGER) AS rank,
                     campaign_id, gifts_total FROM sums ORDER BY gifts_total DESC, campaign_id LIMIT 5),
top_events AS (SELECT * FROM eng WHERE campaign_id IN (SELECT campaign_id FROM top_gifts))"""

TOP_CAMPAIGNS_BY_GIFTS = "WITH" + TOP_GIFTS + "\nSELECT * FROM top_gifts"

TOP_GIFT_CAMPAIGN_EVENTS = "WITH" + TOP_GIFTS + """
SELECT campaign_id, contact_id, activity, num_opens, total_gifts FROM top_events"""

# Ten right-closed equal-width bins over [lo, hi], lowest edge lowered by 0.1% of the range;
# a constant column is widened by 0.1% of its value (0.001 at zero) each way.
_BIN_EDGES = """
rng AS (SELECT min(CAST(num_opens AS DOUBLE)) AS lo, max(CAST(num_opens AS DOUBLE)) AS hi FROM {src}),
adj AS (SELECT CASE WHEN lo = hi THEN lo - CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END ELSE lo END AS a,
               CASE WHEN lo = hi THEN hi + CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END ELSE hi END AS b,
               lo, hi FROM rng WHERE lo IS NOT NULL),
edges AS (SELECT CAST(i AS INTEGER) AS i,
                 CASE WHEN i = 10 THEN b ELSE i * ((b - a) / 10) + a END
                 - CASE WHEN i = 0 AND lo <> hi THEN (hi - lo) * 0.001 ELSE 0 END AS e
          FROM adj, range(0, 11) t(i)),
bins AS (SELECT CAST(l.i + 1 AS INTEGER) AS bin, l.e AS bin_lo, h.e AS bin_hi FROM edges l JOIN edges h ON h.i = l.i + 1)"""

OPENS_EQUAL_WIDTH_BINS = "WITH" + _BIN_EDGES.format(src="campaign") + """
SELECT c.campaign_id, c.num_opens, b.bin, b.bin_lo, b.bin_hi
FROM campaign c LEFT JOIN bins b ON CAST(c.num_opens AS DOUBLE) > b.bin_lo AND CAST(c.num_opens AS DOUBLE) <= b.bin_hi"""

GIFTS_BY_OPENS_BIN = "WITH" + TOP_GIFTS + "," + _BIN_EDGES.format(src="top_events") + """
SELECT g.campaign_id, b.bin, b.bin_lo, b.bin_hi, CAST(coalesce(sum(e.total_gifts), 0) AS DECIMAL(38,2)) AS gifts_total
FROM top_gifts g CROSS JOIN bins b
LEFT JOIN top_events e ON e.campaign_id = g.campaign_id
  AND CAST(e.num_opens AS DOUBLE) > b.bin_lo AND CAST(e.num_opens AS DOUBLE) <= b.bin_hi
GROUP BY g.campaign_id, b.bin, b.bin_lo, b.bin_hi"""

OPENED_COUNT_7D = "WITH" + ENGAGEMENT + """,
o AS (SELECT row_number() OVER () AS rid, * FROM eng WHERE activity = 'Opened')
SELECT o.campaign_id, o.contact_id, o.last_gift_date, count(x.rid) AS opened_7d
FROM o LEFT JOIN o x ON x.last_gift_date BETWEEN o.last_gift_date - INTERVAL 7 DAY AND o.last_gift_date
GROUP BY o.rid, o.campaign_id, o.contact_id, o.last_gift_date"""

TOP_OPENED_EVENTS = ENGAGEMENT + "," + OPENS + """,
ev AS (SELECT row_number() OVER () AS rid, * FROM eng WHERE campaign_id IN (SELECT campaign_id FROM top_opened)),
framed AS (
  SELECT e.rid, e.campaign_id, e.contact_id, e.activity, e.last_gift_date,
         CAST(sum(x.total_gifts) AS DOUBLE) / nullif(count(x.total_gifts), 0) AS avg_gifts_7d
  FROM ev e LEFT JOIN ev x ON x.campaign_id = e.campaign_id AND x.activity = 'Opened'
    AND x.last_gift_date BETWEEN e.last_gift_date - INTERVAL 7 DAY AND e.last_gift_date
  GROUP BY e.rid, e.campaign_id, e.contact_id, e.activity, e.last_gift_date
)"""

AVG_GIFTS_7D = "WITH" + TOP_OPENED_EVENTS + """
SELECT campaign_id, contact_id, activity, last_gift_date, avg_gifts_7d FROM framed"""

CAMPAIGN_AVG_GIFTS_7D = "WITH" + TOP_OPENED_EVENTS + """
SELECT t.campaign_id, avg(f.avg_gifts_7d) AS avg_gifts_7d
FROM top_opened t LEFT JOIN framed f ON f.campaign_id = t.campaign_id GROUP BY t.campaign_id"""

CAMPAIGN_GIFTS = ENGAGEMENT + """,
pairs AS (
  SELECT e.campaign_id, x.total_gifts FROM eng e JOIN eng x ON x.campaign_id = e.campaign_id
    AND x.last_gift_date BETWEEN e.last_gift_date - INTERVAL 7 DAY AND e.last_gift_date
  WHERE e.campaign_id IS NOT NULL
),
totals AS (
  SELECT c.campaign_id, CAST(coalesce(sum(p.total_gifts), 0) AS DECIMAL(38,2)) AS gifts_7d_total
  FROM (SELECT DISTINCT campaign_id FROM eng WHERE campaign_id IS NOT NULL) c
  LEFT JOIN pairs p ON p.campaign_id = c.campaign_id GROUP BY c.campaign_id
)"""

CAMPAIGN_GIFTS_7D = "WITH" + CAMPAIGN_GIFTS + "\nSELECT * FROM totals"

TOP_CAMPAIGNS_GIFTS_7D = "WITH" + CAMPAIGN_GIFTS + "," + HIGHEST + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(t.gifts_7d_total, 0) DESC, h.campaign_id) AS INTEGER) AS position,
       h.campaign_id, h.campaign_name, h.num_opens, h.num_clicks,
       CAST(coalesce(t.gifts_7d_total, 0) AS DECIMAL(38,2)) AS gifts_7d_total
FROM highest h LEFT JOIN totals t ON t.campaign_id = h.campaign_id"""

WITH_PERSONAS = DONORS + "," + ENGAGEMENT + """,
ep AS (SELECT e.campaign_id, e.contact_id, e.account_id, e.activity, d.persona
       FROM eng e LEFT JOIN donors d ON d.account_id = e.account_id)"""

ENGAGEMENT_WITH_PERSONAS = "WITH" + WITH_PERSONAS + "\nSELECT * FROM ep"

OPENS_BY_PERSONA = "WITH" + WITH_PERSONAS + """
SELECT persona, count(*) AS opened_events FROM ep WHERE activity = 'Opened' AND persona IS NOT NULL GROUP BY persona"""

PERSONA_CAMPAIGN_ACTIVITY = "WITH" + WITH_PERSONAS + """
SELECT persona, CASE WHEN activity = 'Unsubscribed' THEN 'Unsubscribed' ELSE 'Others' END AS activity_cat,
       count(*) AS events
FROM ep WHERE persona IS NOT NULL GROUP BY 1, 2"""

CAMPAIGN_ENGAGEMENT_RATES = """
SELECT campaign_id, campaign_name,
  CAST(num_opens AS DOUBLE) / nullif(num_recipients, 0) AS open_rate,
  CAST(num_clicks AS DOUBLE) / nullif(num_recipients, 0) AS click_rate,
  CAST(num_clicks AS DOUBLE) / nullif(num_opens, 0) AS click_to_open_rate,
  CAST(num_unsubscribed AS DOUBLE) / nullif(num_recipients, 0) AS unsubscribe_rate
FROM campaign"""
