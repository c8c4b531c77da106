SELECT card_id, notice_on, (expires_on - notice_on)::INT AS days_left
FROM cards JOIN (VALUES (DATE '2025-06-23'), (DATE '2025-06-30')) runs (notice_on) ON expires_on <= notice_on + 90
