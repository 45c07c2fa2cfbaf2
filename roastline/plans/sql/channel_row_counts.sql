SELECT c.channel, CAST(count(f.line_id) AS BIGINT) AS n
FROM (VALUES ('b2c'), ('b2b'), ('retail')) AS c(channel) LEFT JOIN fact f USING (channel)
GROUP BY c.channel
