WITH RECURSIVE
-- include: genre_steps
SELECT genre_id, ancestor_id, lvl FROM genre_steps
