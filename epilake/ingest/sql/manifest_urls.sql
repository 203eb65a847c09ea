-- The manifest with each entry's full URL.
SELECT *, rtrim(coalesce(source_base_url, 'https://feeds.health.example'), '/') || '/'
              || ltrim(source_relative_url, '/') AS url
FROM file_manifest
