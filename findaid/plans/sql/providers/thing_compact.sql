SELECT seq, thing_id, url, public_url, name, description, license, tags, (
    SELECT like_count FROM thing_sightings AS hit
    WHERE hit.is_current AND hit.kind = 'search' AND hit.url = detail.url
    ORDER BY hit.seq DESC, hit.pos DESC LIMIT 1
) AS like_count
FROM thing_sightings AS detail
WHERE is_current AND kind = 'detail' AND thing_id IS NOT NULL
