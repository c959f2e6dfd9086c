"""DuckDB reference queries for the expected output of the ``landing`` jobs that do not parse CSV."""

_INTAKE = """
named AS (
    SELECT file_id, org_name, landed_at, if(octet_length(file_bytes) > 0, sha256(file_bytes), NULL) AS sha_256_hash,
        CASE WHEN file_pattern IS NULL THEN 'no_source'
             WHEN NOT ends_with(lower(file_name), '.csv') THEN 'not_csv'
             WHEN NOT regexp_matches(file_name, '^(?:' || file_pattern || ')') THEN 'name_mismatch'
             WHEN sha_256_hash IS NULL THEN 'empty' END AS rejection
    FROM landing_files LEFT JOIN feed_sources USING (org_name)
),
intake AS (
    SELECT *, CASE WHEN rejection IS NOT NULL THEN rejection
                   WHEN sha_256_hash IN (SELECT sha_256_hash FROM file_registry) THEN 'known'
                   WHEN row_number() OVER (PARTITION BY sha_256_hash, rejection ORDER BY landed_at, file_id) > 1
                       THEN 'duplicate'
                   ELSE 'new' END AS status
    FROM named
)"""

LANDING_FILE_INTAKE = f"WITH {_INTAKE} SELECT file_id, sha_256_hash, status FROM intake"

FILE_REGISTRY_APPEND = f"""WITH {_INTAKE}
SELECT *, count(*) OVER (PARTITION BY sha_256_hash) AS registrations
FROM (SELECT sha_256_hash, file_uuid AS stored_uuid, uploaded_at AT TIME ZONE 'UTC' AS uploaded_at, org_name
      FROM file_registry
      UNION ALL SELECT sha_256_hash, NULL, landed_at AT TIME ZONE 'UTC', org_name FROM intake WHERE status = 'new')
QUALIFY row_number() OVER (PARTITION BY sha_256_hash ORDER BY uploaded_at, stored_uuid) = 1"""

FILE_NAME_ATTRIBUTES = """
SELECT file_id, nullif(string_split(file_name, '_')[owner_token + 1], '') AS owner_pmn,
    coalesce(left(string_split(file_name, '_')[pmn_token + 1], pmn_length), '') AS pmn_code,
    CASE WHEN regexp_matches(file_name, home_pattern) THEN 'home'
         WHEN regexp_matches(file_name, visiting_pattern) THEN 'visiting' ELSE 'unknown' END AS file_type
FROM landing_files JOIN feed_sources USING (org_name)"""
