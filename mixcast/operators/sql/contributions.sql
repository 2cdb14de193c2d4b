-- Each week's prediction split into base, channel and control terms in currency.
-- uses: _stored_models, _hill_terms
WITH p AS (SELECT * FROM panel WHERE geo_id IN (SELECT geo_id FROM _stored_models))
SELECT geo_id, week, channel AS component, beta * (z * z) / (1 + z * z) * scale_revenue AS value FROM _hill_terms
UNION ALL SELECT p.geo_id, p.week, 'base', m.intercept * m.scale_revenue FROM p JOIN _stored_models m ON m.geo_id = p.geo_id
UNION ALL SELECT p.geo_id, p.week, 'seasonality', m.gamma_seasonality * p.seasonality * m.scale_revenue FROM p JOIN _stored_models m ON m.geo_id = p.geo_id
UNION ALL SELECT p.geo_id, p.week, 'trend', m.gamma_trend * p.trend * m.scale_revenue FROM p JOIN _stored_models m ON m.geo_id = p.geo_id
UNION ALL SELECT p.geo_id, p.week, 'events', m.gamma_events * p.events * m.scale_revenue FROM p JOIN _stored_models m ON m.geo_id = p.geo_id
