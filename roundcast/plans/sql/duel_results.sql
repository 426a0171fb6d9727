-- Each duel from both points of view.
SELECT match_id, attacker_steamid AS steamid, true AS won FROM $duels
UNION ALL
SELECT match_id, user_steamid, false FROM $duels
