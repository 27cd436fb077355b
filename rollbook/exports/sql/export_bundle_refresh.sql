-- The first refresh of a new output folder.
-- Uses: stream_export_bundle
SELECT *, 'created' AS outcome FROM stream_export_bundle
