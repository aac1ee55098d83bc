-- Season ratings with unusable values as null.
SELECT team_id, season, nullif(team_name, '') AS rating_team_name,
       CASE WHEN isfinite(off_rating) THEN off_rating END AS off_rating,
       CASE WHEN isfinite(def_rating) THEN def_rating END AS def_rating,
       CASE WHEN isfinite(net_rating) THEN net_rating END AS net_rating,
       CASE WHEN isfinite(pace) THEN pace END AS pace
FROM season_ratings
