-- The games with the home side's measures as `h` and the away side's as `a`.
-- uses: ordered_games, side_form
SELECT g.*, h, a
FROM ordered_games g
JOIN side_form h ON h.seq = g.seq AND h.side = 'home'
JOIN side_form a ON a.seq = g.seq AND a.side = 'away'
