-- Jobs posted in December 2024 by any department.
SELECT job_id FROM job_position WHERE posted_date >= DATE '2024-12-01' AND posted_date < DATE '2025-01-01'
