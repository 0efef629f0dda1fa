-- Class by binary label cross-tab with a flag for contradicting pairs.
SELECT Label_multi, Label_binary, count(*) AS rows,
       coalesce((Label_multi = 'normal' AND Label_binary = 0) OR (Label_multi <> 'normal' AND Label_binary = 1), false) AS consistent
FROM biflow_records GROUP BY Label_multi, Label_binary
