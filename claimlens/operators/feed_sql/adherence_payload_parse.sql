-- One row per adherence record field of every payload that is a printed list of records.
WITH p AS (
    SELECT person_id, service_date, regexp_extract_all(adherence_ratio, '\{(?:\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*(?:,\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*)*,?)?\s*\}') AS recs
    FROM adherence_feed
    WHERE regexp_matches(adherence_ratio, '\A\s*\[\s*(?:\{(?:\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*(?:,\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*)*,?)?\s*\}\s*(?:,\s*\{(?:\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*(?:,\s*(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")\s*:\s*(?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None)\s*)*,?)?\s*\}\s*)*,?\s*)?\]\s*\z')
),
r AS (
    SELECT person_id, service_date, unnest(range(len(recs))) AS i, unnest(recs) AS rec FROM p
),
f AS (
    SELECT person_id, service_date, i,
           unnest(regexp_extract_all(rec, '\s*((?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*"))\s*:\s*((?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None))\s*', 1)) AS k,
           unnest(regexp_extract_all(rec, '\s*((?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*"))\s*:\s*((?:(?:''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*")|(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)|True|False|None))\s*', 2)) AS v
    FROM r
)
SELECT person_id, service_date, CAST(i AS INTEGER) AS record_index, CASE WHEN k[1] IN ('''', '"') THEN substring(k, 2, length(k) - 2) WHEN k = 'True' THEN 'true' WHEN k = 'False' THEN 'false' WHEN k = 'None' THEN NULL ELSE k END AS field, CASE WHEN v[1] IN ('''', '"') THEN substring(v, 2, length(v) - 2) WHEN v = 'True' THEN 'true' WHEN v = 'False' THEN 'false' WHEN v = 'None' THEN NULL ELSE v END AS value
FROM f
