CASE form_version WHEN 'Current' THEN 1 WHEN 'Original' THEN 2 ELSE 3 END
