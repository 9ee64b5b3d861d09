-- uses: legs
ustops AS (SELECT DISTINCT service_date, title FROM usable)
SELECT u.service_date, u.title, n.train_number, n.train_name
FROM ustops u
JOIN (SELECT DISTINCT service_date, title, train_number, train_name FROM named) n
  USING (service_date, title)
