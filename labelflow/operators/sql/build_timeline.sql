-- Phase starts to intervals: each phase ends where the run's next phase starts.
SELECT run_id, phase_no, label, start_us,
       lead(start_us) OVER (PARTITION BY run_id ORDER BY phase_no) AS end_us
FROM run_phases
