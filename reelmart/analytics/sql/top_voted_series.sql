-- The ten series whose episodes drew most votes.
SELECT * FROM series_by_votes WHERE rank_no <= 10
