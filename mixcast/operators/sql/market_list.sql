-- Distinct markets of the current panel.
SELECT DISTINCT market FROM panel
