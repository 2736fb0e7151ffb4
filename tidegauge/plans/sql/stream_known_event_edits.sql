-- uses: known_events_merge
SELECT * FROM known_events_merge
