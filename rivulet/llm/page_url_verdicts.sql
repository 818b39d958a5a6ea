-- Verdict for every web page: the longest rule that fits, otherwise the words of the host.
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), address AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's') AS raw_host,
           regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
    FROM pages
), named AS (
    SELECT page_id, path, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM address
)
SELECT p.page_id, p.host, p.path, best.rule,
       coalesce(best.verdict, CASE WHEN regexp_matches(p.host,
           '(^|[^a-z0-9])(ads|adult|adserver|bet|bets|betting|casino|casinos|escort|escorts|gambling|hentai|jackpot|lottery|nude|nudes|pharma|pills|poker|porn|porno|sex|slots|spam|tracker|viagra|warez|xxx)([^a-z0-9]|$)')
           THEN 'block' ELSE 'allow' END) AS verdict
FROM named p
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE (p.host = r.host OR p.host LIKE '%.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC, length(r.host) DESC, r.verdict DESC
    LIMIT 1
) best ON true
