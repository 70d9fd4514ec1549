SELECT watch_id, client_id, event_page_path, event_category, event_action, event_value,
       event_label, ab_variant, order_price, currency, dnd_form
FROM {{latest_hits}} l
