-- uses: newest_employees
SELECT employee_id, first_name || ' ' || last_name AS full_name, coalesce(home_phone, 'No Disponible') AS phone,
       coalesce(email, secondary_email, 'Sin Correo') AS contact_email,
       coalesce('$' || nullif(bonus, 0), 'sin bono') AS bonus_label
FROM newest_employees
