SELECT ('0x' || left(sha256(length(h.watch_id::VARCHAR)::VARCHAR || ':' || h.watch_id::VARCHAR || '|'
                     || length(h.client_id)::VARCHAR || ':' || h.client_id), 15))::UBIGINT::BIGINT AS hit_id,
       h.watch_id, h.client_id, h.counter_id, v.visit_id, h.date, h.date_time, h.title, h.url, h.gclid,
       h.artificial, h.page_charset, h.is_page_view, h.link, h.download, h.not_bounce, h.http_error,
       h.goals_id, h.share_service, h.share_url, h.share_title, h.i_frame, h.event_page_path,
       h.event_category, h.event_action, h.event_value, h.event_label, h.ab_variant, h.order_price,
       h.currency, h.dnd_form, h.hit_type, h.meta_timestamp, 'hits_mart' AS meta_subproc_code
FROM {{latest_hits}} h
LEFT JOIN (SELECT watch_id, max(visit_id) AS visit_id FROM {{visit_hit_links}} l
           WHERE meta_subproc_code = 'visits' GROUP BY watch_id) v
  ON h.watch_id = v.watch_id
