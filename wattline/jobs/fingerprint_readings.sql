-- First 16 hex digits of SHA-256 over the Python-style JSON text of the software identity.
SELECT id, device_id, substr(sha256('{"agent_version": ' || '"' || CASE WHEN regexp_matches(coalesce(agent_version, 'unknown'), '^[ !#-\[\]-~]*$') THEN coalesce(agent_version, 'unknown') ELSE array_to_string(list_transform(regexp_extract_all(coalesce(agent_version, 'unknown'), '(?s).'), lambda c: CASE WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t' WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f' WHEN unicode(c) BETWEEN 32 AND 126 THEN c WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c)) ELSE printf('\u%04x\u%04x', 55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)) END), '') END || '"' || ', "gpu_model": ' || '"' || CASE WHEN regexp_matches(coalesce(gpu_model, 'unknown'), '^[ !#-\[\]-~]*$') THEN coalesce(gpu_model, 'unknown') ELSE array_to_string(list_transform(regexp_extract_all(coalesce(gpu_model, 'unknown'), '(?s).'), lambda c: CASE WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t' WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f' WHEN unicode(c) BETWEEN 32 AND 126 THEN c WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c)) ELSE printf('\u%04x\u%04x', 55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)) END), '') END || '"' || ', "os_type": ' || '"' || CASE WHEN regexp_matches(coalesce(os_type, 'unknown'), '^[ !#-\[\]-~]*$') THEN coalesce(os_type, 'unknown') ELSE array_to_string(list_transform(regexp_extract_all(coalesce(os_type, 'unknown'), '(?s).'), lambda c: CASE WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t' WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f' WHEN unicode(c) BETWEEN 32 AND 126 THEN c WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c)) ELSE printf('\u%04x\u%04x', 55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)) END), '') END || '"' || ', "os_version": ' || '"' || CASE WHEN regexp_matches(coalesce(os_version, 'unknown'), '^[ !#-\[\]-~]*$') THEN coalesce(os_version, 'unknown') ELSE array_to_string(list_transform(regexp_extract_all(coalesce(os_version, 'unknown'), '(?s).'), lambda c: CASE WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t' WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f' WHEN unicode(c) BETWEEN 32 AND 126 THEN c WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c)) ELSE printf('\u%04x\u%04x', 55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)) END), '') END || '"' || '}'), 1, 16) AS fingerprint FROM energy_raw ORDER BY id
