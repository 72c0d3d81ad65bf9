"""DuckDB SQL for the campaigns that engage the same households."""

CAMPAIGN_AFFINITY = """
WITH engaged AS (SELECT DISTINCT campaign_id, account_id FROM tracking JOIN contact USING (contact_id)
                 WHERE activity IN ('Opened', 'Clicked') AND campaign_id IS NOT NULL AND account_id IS NOT NULL),
     sizes AS (SELECT campaign_id, count(*) AS households FROM engaged GROUP BY ALL),
     pairs AS (SELECT a.campaign_id, b.campaign_id AS other_campaign_id, count(*) AS shared_households
               FROM engaged a JOIN engaged b ON a.account_id = b.account_id AND a.campaign_id <> b.campaign_id GROUP BY ALL),
     scored AS (SELECT p.*, shared_households / (s.households + o.households - shared_households) AS affinity
                FROM pairs p JOIN sizes s ON s.campaign_id = p.campaign_id JOIN sizes o ON o.campaign_id = p.other_campaign_id)
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY affinity DESC, other_campaign_id)::INT AS position,
       other_campaign_id, shared_households, affinity
FROM scored QUALIFY position <= 5"""
