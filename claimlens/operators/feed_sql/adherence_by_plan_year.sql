-- Per spine row with a plan year: matching parsable adherence rows dated within the plan year.
WITH s AS (
    SELECT *, CAST(substring(plan_year, 1, 10) AS DATE) AS py_start, CAST(substring(plan_year, 12) AS DATE) AS py_end
    FROM member_spine WHERE plan_year IS NOT NULL
),
f AS (
    SELECT person_id, service_date, len(regexp_extract_all(adherence_ratio, '\{(?:\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*(?:,\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*)*,?)?\s*\}')) AS n
    FROM adherence_feed WHERE regexp_matches(adherence_ratio, '\A\s*\[\s*(?:\{(?:\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*(?:,\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*)*,?)?\s*\}\s*(?:,\s*\{(?:\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*(?:,\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*)*,?)?\s*\}\s*)*,?\s*)?\]\s*\z')
)
SELECT s.eg_nid, s.plan_year, s.member_unique_id,
       coalesce(strftime(max(f.service_date), '%Y-%m-%d'), '') AS max_claim_date,
       count(f.service_date) AS feed_rows, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS records
FROM s LEFT JOIN f ON f.person_id = s.member_unique_id AND f.service_date BETWEEN s.py_start AND s.py_end
GROUP BY ALL
