SELECT unnest(['csv', 'json', 'orc']) AS file_format,
       purchase_id, placed_ts, total_cents, weight_kg, returned, gift_note
FROM purchases
