WITH placed AS $tick_rounds,
sides AS (
    SELECT match_id, tick, if(team_num = 2, 'T', 'CT') AS side,
        count(DISTINCT steamid) AS alive, min(steamid) AS steamid
    FROM player_ticks
    WHERE is_alive AND team_num IN (2, 3)
    GROUP BY ALL),
clutches AS (
    SELECT match_id, round, own.side, tick, own.steamid, other.alive AS opponents, winner
    FROM sides own JOIN sides other USING (match_id, tick) JOIN placed USING (match_id, tick)
    WHERE own.side <> other.side AND own.alive = 1
    QUALIFY row_number() OVER (PARTITION BY match_id, round, own.side ORDER BY tick) = 1),
deaths AS (SELECT DISTINCT * FROM $clean_deaths d JOIN placed USING (match_id, tick))
SELECT * EXCLUDE (winner),
    (SELECT count(*) FROM deaths d
        WHERE d.match_id = c.match_id AND d.round = c.round AND d.tick > c.tick
            AND attacker_steamid = c.steamid) AS kills,
    winner IS NOT DISTINCT FROM side AS won
FROM clutches c
