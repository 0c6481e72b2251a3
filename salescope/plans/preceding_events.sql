WITH e AS (SELECT *, row_number() OVER () AS n FROM events),
earlier AS (
  SELECT e.n, arg_min(struct_pack(id := p.event_id, kind := p.event_type, ts := p.ts),
                      struct_pack(late := -epoch_us(p.ts), id := p.event_id, kind := p.event_type)) AS p
  FROM e JOIN e AS p ON p.user_id = e.user_id AND p.ts < e.ts AND p.event_type <> e.event_type
  GROUP BY e.n)
SELECT event_id, user_id, event_type, p.id AS previous_event_id, p.kind AS previous_type,
       (epoch_us(ts) - epoch_us(p.ts)) / 1000000 AS seconds_since
FROM e LEFT JOIN earlier USING (n)
