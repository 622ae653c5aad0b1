-- Latest bronze row per raw (craft, timestamp); ties by message, coordinates, file.
SELECT * FROM position_bronze
QUALIFY row_number() OVER (PARTITION BY craft, "timestamp"
        ORDER BY ingested_at DESC NULLS LAST, message DESC NULLS LAST,
                 position.latitude DESC NULLS LAST, position.longitude DESC NULLS LAST,
                 source_file DESC NULLS LAST) = 1
