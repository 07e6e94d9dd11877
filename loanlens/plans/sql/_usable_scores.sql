-- The scores that can be placed on a ROC curve.
SELECT * FROM legacy_scores WHERE isfinite(score) AND is_default IN (0, 1)
