-- Bronze rows with one flag per integrity rule.
SELECT b.*,
       craft IS NULL AS craft_null,
       craft IS NOT NULL AND NOT regexp_full_match(craft, 'OBJ-[0-9]{2}-[0-9]{5}') AS craft_malformed,
       "timestamp" IS NULL AS timestamp_null,
       ingested_at IS NULL AS ingested_at_null,
       coalesce(ingested_at < to_timestamp("timestamp"), false) AS ingested_before_observed,
       position IS NULL AS position_null,
       position IS NOT NULL AND coalesce(NOT (
            regexp_full_match(trim(position.latitude, E' \t\n\x0b\f\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR regexp_full_match(lower(trim(position.latitude, E' \t\n\x0b\f\r')), 'nan|[+-]?(inf|infinity)'))
          OR isnan(TRY_CAST(trim(position.latitude, E' \t\n\x0b\f\r') AS DOUBLE))
          OR abs(TRY_CAST(trim(position.latitude, E' \t\n\x0b\f\r') AS DOUBLE)) > 90, true) AS latitude_invalid,
       position IS NOT NULL AND coalesce(NOT (
            regexp_full_match(trim(position.longitude, E' \t\n\x0b\f\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR regexp_full_match(lower(trim(position.longitude, E' \t\n\x0b\f\r')), 'nan|[+-]?(inf|infinity)'))
          OR isnan(TRY_CAST(trim(position.longitude, E' \t\n\x0b\f\r') AS DOUBLE))
          OR abs(TRY_CAST(trim(position.longitude, E' \t\n\x0b\f\r') AS DOUBLE)) > 180, true) AS longitude_invalid,
       coalesce(lower(replace(trim(message, ' '), 'İ', 'i' || chr(775))) <> 'success', true) AS message_not_success
FROM position_bronze b
